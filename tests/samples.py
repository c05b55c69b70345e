"""Small synthetic test tables with hand-computed expected results."""

from datetime import date, datetime

from courselake.entities import ASSESSMENT, COURSES, ENROLLMENT, PAYMENTS, STUDENTS

DEFAULT_DATE = "2024-01-01"

# Deliberately dirty rows that together violate all 23 data quality rules.
DIRTY_ROWS = {
    STUDENTS: [
        ("1", "Ann Lee", "ann@example.com", "Pune", DEFAULT_DATE),
        ("1", "Dup Row", "dup@example.com", "Pune", DEFAULT_DATE),
        ("abc", "No Id", "a@example.com", "Pune", DEFAULT_DATE),
        ("xyz", "No Id", "b@example.com", "Pune", DEFAULT_DATE),
        ("2", "bo o'neil", " bo@example.com", "Oslo", "bad"),
        ("3", "Cy Roy", "cy@example.com", "  ", DEFAULT_DATE),
        ("3", "Cy Roy", "cy@example.com", "Rome", DEFAULT_DATE),
        ("4", "McDonald", None, "Lima", DEFAULT_DATE),
    ],
    COURSES: [
        ("10", "SQL", "data", "50", "Kay"),
        ("11", "ML", "AI/ML", "500", "Kay"),
        ("c", "X", "data", "100", "Kay"),
        ("12", "X", "Data", "free", "Kay"),
        ("13", "X", "Data", "501", "Kay"),
    ],
    ENROLLMENT: [
        ("100", "1", "10", DEFAULT_DATE, "active"),
        ("e", "1", "10", DEFAULT_DATE, "active"),
        ("101", "x", "10", DEFAULT_DATE, "active"),
        ("102", "1", "10", DEFAULT_DATE, "Active"),
        ("103", "3", "10", DEFAULT_DATE, "active"),
    ],
    ASSESSMENT: [
        ("200", "1", "10", "0", DEFAULT_DATE),
        ("201", "2.0", "11", "100.004", DEFAULT_DATE),
        ("a", "1", "10", "80", DEFAULT_DATE),
        ("202", "1", None, "80", DEFAULT_DATE),
        ("203", "1", "10", "absent", DEFAULT_DATE),
        ("204", "1", "10", "101", DEFAULT_DATE),
        ("205", "1", "13", "80", DEFAULT_DATE),
    ],
    PAYMENTS: [
        ("300", "1", "10", "50", DEFAULT_DATE, " UPI "),
        ("p", "1", "10", "60", DEFAULT_DATE, "Cash"),
        ("301", "x", "10", "60", DEFAULT_DATE, "Cash"),
        ("302", "1", "10", "ten", DEFAULT_DATE, "Cash"),
        ("303", "1", "10", "49.99", DEFAULT_DATE, " crypto"),
        ("304", "1", "10", "60", DEFAULT_DATE, "net banking "),
        ("305", "1", "10", "60", DEFAULT_DATE, None),
        ("306", "99", "99", "60", DEFAULT_DATE, "CASH"),
    ],
}

# Expected results of cleaning DIRTY_ROWS: valid rows, and violations as (table, row, reason).
EXPECTED_VALID_ROWS = {
    STUDENTS: [
        (1, "Ann Lee", "ann@example.com", "Pune", date(2024, 1, 1)),
        (2, "Bo O'Neil", "bo@example.com", "Oslo", None),
        (4, "Mcdonald", None, "Lima", date(2024, 1, 1)),
    ],
    COURSES: [(10, "SQL", "data", 50, "Kay"), (11, "ML", "ai/ml", 500, "Kay")],
    ENROLLMENT: [(100, 1, 10, date(2024, 1, 1), "active")],
    ASSESSMENT: [
        (200, 1, 10, 0, date(2024, 1, 1)),
        (201, 2, 11, 100, date(2024, 1, 1)),
    ],
    PAYMENTS: [(300, 1, 10, 50, date(2024, 1, 1), "Upi")],
}
EXPECTED_VIOLATIONS = [
    ("assessment", 3, "Non-numeric assessment_id"),
    ("assessment", 4, "Non-numeric student_id/course_id"),
    ("assessment", 5, "Non-numeric score"),
    ("assessment", 6, "Score out of range [0,100]"),
    ("assessment", 7, "Invalid FK student_id/course_id"),
    ("courses", 2, "Invalid casing in category"),
    ("courses", 3, "Non-numeric course_id"),
    ("courses", 4, "Non-numeric price"),
    ("courses", 5, "Invalid casing in category"),
    ("courses", 5, "Price out of range [50,500]"),
    ("enrollment", 2, "Non-numeric enrollment_id"),
    ("enrollment", 3, "Non-numeric student_id/course_id"),
    ("enrollment", 4, "Invalid status enum"),
    ("enrollment", 5, "Invalid FK student_id/course_id"),
    ("payments", 2, "Non-numeric payment_id"),
    ("payments", 3, "Non-numeric student_id/course_id"),
    ("payments", 4, "Non-numeric amount"),
    ("payments", 5, "Amount out of range [50,500]"),
    ("payments", 6, "Invalid method enum"),
    ("payments", 7, "Invalid method enum"),
    ("payments", 8, "Invalid FK student_id/course_id"),
    ("students", 3, "Non-numeric student_id"),
    ("students", 5, "Invalid casing in name"),
    ("students", 5, "Whitespace in email"),
    ("students", 6, "Missing city"),
    ("students", 8, "Invalid casing in name"),
    ("students", 8, "Whitespace in email"),
]

CLEAN_ROWS = {
    STUDENTS: [
        (student_id, name, f"s{student_id}@example.com", "Pune", DEFAULT_DATE)
        for student_id, name in enumerate(
            ["Ann Lee", "Bo Kim", "Cy Roy", "Di Fox"], start=1
        )
    ],
    COURSES: [
        (10, "SQL", "data", 100, "Kay"),
        (11, "SQL", "data", 200, "Kay"),
        (12, "Art", "design", 50, "Kay"),
        (13, "Idle", "design", 500, None),
    ],
    ENROLLMENT: [
        (100, 1, 10, "2024-01-01", "active"),
        (101, 1, 10, "2024-01-05", "active"),
        (102, 1, 12, "2024-01-07", "dropped"),
        (103, 2, 11, "2024-02-01", "dropped"),
        (104, 3, 12, "2024-02-02", "completed"),
    ],
    ASSESSMENT: [
        (200, 1, 10, 90, "2024-03-01"),
        (201, 1, 10, 40, None),
        (202, 2, 12, 60, "2024-03-05"),
        (203, 2, 12, 70, "2024-03-05"),
        (204, 4, 11, 80, "2024-03-09"),
    ],
    PAYMENTS: [
        (300, 1, 10, 100, "2024-01-15", "Cash"),
        (301, 1, 10, 50, "2024-01-31", "Upi"),
        (302, 2, 11, 500, "2024-01-20", "Cash"),
        (303, 2, 12, 60, None, "Cash"),
    ],
}

PAYMENTS_HEADER = ",".join(PAYMENTS.columns)

# Updates to the clean enrollments, covering stale updates, null and tied timestamps,
# invalid values, duplicate deliveries and inserts.
UPDATES = [
    (1, "100", "1", "10", DEFAULT_DATE, "completed", datetime(2026, 1, 9)),
    (2, "100", "1", "10", DEFAULT_DATE, "dropped", datetime(2026, 1, 2)),
    (4, "103", "2", "11", DEFAULT_DATE, "completed", datetime(2026, 1, 9)),
    (3, "100", "1", "10", DEFAULT_DATE, "dropped", None),
    (5, "103.0", "2", "12", None, "active", datetime(2026, 1, 9)),
    (6, "104", "3", "12", DEFAULT_DATE, "dropped", None),
    (7, "101", "1", "10", DEFAULT_DATE, "Dropped", datetime(2026, 1, 9, 23, 59)),
    (7, "101", "1", "10", DEFAULT_DATE, "Dropped", datetime(2026, 1, 9, 23, 59)),
    (8, "105", "4", "13", DEFAULT_DATE, "active", datetime(2026, 1, 9)),
]
