"""Schemas, primary keys and foreign key relationships of the five business tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID_TYPE = LongType()
MEASURE_TYPE = DecimalType(18, 2)
DATE_TYPE = DateType()
TEXT_TYPE = StringType()


@dataclass(frozen=True, eq=False)
class Entity:
    """A business table with its primary key as the first column and a foreign key to each parent."""

    name: str
    types: Mapping[str, DataType]
    parents: tuple[Entity, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        """The typed schema of the cleaned table."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def raw_schema(self) -> StructType:
        """The raw schema: ``row_no`` for the source row order, then every field as a string."""
        fields = [StructField(name, TEXT_TYPE) for name in self.types]
        return StructType([StructField("row_no", LongType()), *fields])

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver.{self.name}"


STUDENTS = Entity(
    "students",
    {
        "student_id": ID_TYPE,
        "name": TEXT_TYPE,
        "email": TEXT_TYPE,
        "city": TEXT_TYPE,
        "signup_date": DATE_TYPE,
    },
)
COURSES = Entity(
    "courses",
    {
        "course_id": ID_TYPE,
        "course_name": TEXT_TYPE,
        "category": TEXT_TYPE,
        "price": MEASURE_TYPE,
        "instructor": TEXT_TYPE,
    },
)
DIMENSIONS = (STUDENTS, COURSES)

ENROLLMENT = Entity(
    "enrollment",
    {
        "enrollment_id": ID_TYPE,
        "student_id": ID_TYPE,
        "course_id": ID_TYPE,
        "enroll_date": DATE_TYPE,
        "status": TEXT_TYPE,
    },
    parents=DIMENSIONS,
)
ASSESSMENT = Entity(
    "assessment",
    {
        "assessment_id": ID_TYPE,
        "student_id": ID_TYPE,
        "course_id": ID_TYPE,
        "score": MEASURE_TYPE,
        "attempt_date": DATE_TYPE,
    },
    parents=DIMENSIONS,
)
PAYMENTS = Entity(
    "payments",
    {
        "payment_id": ID_TYPE,
        "student_id": ID_TYPE,
        "course_id": ID_TYPE,
        "amount": MEASURE_TYPE,
        "payment_date": DATE_TYPE,
        "method": TEXT_TYPE,
    },
    parents=DIMENSIONS,
)
FACTS = (ENROLLMENT, ASSESSMENT, PAYMENTS)
ENTITIES = DIMENSIONS + FACTS

# Join keys shared by the fact tables.
STUDENT_COURSE_KEYS = ["student_id", "course_id"]
