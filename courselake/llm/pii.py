"""Replace PII with realistic surrogates, using DataFrame operations only.

All variants of an entity map to the same surrogate across the corpus, so references to a person or
account stay consistent. Distinct entities get distinct surrogates, and no surrogate collides with a
real entity in the corpus. Given names are exempt from the last rule: they are replaced with other
real names of the same script and gender.

Only documents that contain PII are shuffled. Entities are deduplicated before surrogates are
generated, and mentions of a frequent entity are spread across tasks to avoid skew.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.llm.pii_detection import (
    GIVEN_NAME,
    split_around_mentions,
    normalize_mention,
    contains_pii,
    is_name,
    extract_name_words,
    extract_candidate_mentions,
)
from courselake.llm.pii_surrogates import (
    format_surrogate,
    hmac_sha256,
    generate_surrogate,
)
from courselake.llm.scratch import set_apart
from courselake.operators.frames import union_by_name
from courselake.operators.skew import skew_aware_join
from courselake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    temporary,
)


def pseudonymize_pii(docs: DataFrame, key: bytes, max_attempts: int = 12) -> DataFrame:
    """Replace PII in ``text`` and add a ``replacements`` array of (kind, surrogate) in text order.

    Covers email and IP addresses, card, bank account, social security and phone numbers, secrets
    and personal names. Each word of a name is replaced throughout its text, even when it appears
    alone or in uppercase; initials and particles such as "van" are preserved.

    The result is deterministic for a given ``key`` and corpus; without the key, a guessed original
    cannot be verified. For ``max_attempts``, see :func:`assign_surrogates`. Raw PII is written to
    shuffle files and to the shared scratch directory, and is removed from the latter even on
    failure. The key appears in the query plan. Secure all of these and the Spark event log to the
    same level as the source texts.

    Texts without PII, including null and empty ones, are returned unchanged with no replacements.
    Every row is kept, and duplicate rows get identical texts. Other columns pass through, nulls
    included, except that an existing ``replacements`` is overwritten.
    """
    # Row ids depend on partitioning and row order, so they must be materialized before use.
    rows = docs.drop("replacements").select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
    )
    with (
        set_apart(rows, contains_pii(F.col("row.text"))) as (pii_rows, clean_rows),
        temporary(_explode_mentions(pii_rows)) as mentions,
    ):
        surrogates = assign_surrogates(
            mentions.select("kind", "entity").dropna(), key, max_attempts
        )
        try:
            pseudonymized = materialize(
                _replace_mentions(pii_rows, mentions, surrogates)
            )
        finally:
            release(surrogates)
    empty_replacements = F.array().cast(pseudonymized.schema["replacements"].dataType)
    unchanged = clean_rows.select("row", empty_replacements.alias("replacements"))
    return union_by_name([pseudonymized, unchanged]).select("row.*", "replacements")


def assign_surrogates(
    entities: DataFrame, key: bytes, max_attempts: int = 12
) -> DataFrame:
    """Assign each distinct (kind, entity) a ``surrogate`` that is collision-free within its kind.

    If several entities generate the same unused surrogate, the one that sorts first keeps it. The
    others retry, as do those that hit an assigned surrogate or a real value (given names excepted).
    After ``max_attempts`` collisions, an entity falls back to a placeholder such as
    ``<ip-5f3a...>``, which is unique but not format-preserving.
    """
    with ExitStack() as stack:
        pending, metrics = materialize_with_metrics(
            entities.distinct(), left=F.count("*")
        )
        stack.callback(release, pending)
        reserved = pending.filter(F.col("kind") != GIVEN_NAME).toDF("kind", "surrogate")
        rounds = []
        while metrics["left"] and len(rounds) < max_attempts:
            candidates, metrics = _draw_candidate_surrogates(
                pending, reserved, key, len(rounds)
            )
            stack.callback(release, candidates)
            rounds.append(candidates.filter("entity = owner").drop("owner"))
            pending = candidates.filter("entity <> owner").select("kind", "entity")
            reserved = reserved.union(rounds[-1].select("kind", "surrogate"))
        fallback = F.format_string(
            "<%s-%s>", "kind", F.substring(_derive_seed(key, max_attempts), 1, 32)
        )
        return materialize(
            union_by_name([*rounds, pending.withColumn("surrogate", fallback)])
        )


def _draw_candidate_surrogates(
    pending: DataFrame, reserved: DataFrame, key: bytes, attempt: int
) -> tuple[DataFrame, dict]:
    """Return each entity's candidate ``surrogate`` and its ``owner``; ``left`` counts the rejected."""
    surrogate = generate_surrogate(
        F.col("entity"), F.col("kind"), F.col("seed"), key, attempt
    )
    seeded = pending.withColumn("seed", _derive_seed(key, attempt))
    with temporary(
        seeded.select("kind", "entity", surrogate.alias("surrogate"))
    ) as candidates:
        # Reserved values have a null entity, which is coalesced to "" and so wins any collision.
        grouped = union_by_name([candidates, reserved]).groupBy("kind", "surrogate")
        owners = grouped.agg(F.min(F.coalesce("entity", F.lit(""))).alias("owner"))
        return materialize_with_metrics(
            candidates.join(owners, ["kind", "surrogate"]),
            left=F.expr("count_if(entity <> owner)"),
        )


def _derive_seed(key: bytes, attempt: int) -> Column:
    return hmac_sha256(key, F.concat_ws("\n", F.lit(str(attempt)), "kind", "entity"))


def _explode_mentions(pii_rows: DataFrame) -> DataFrame:
    """Return each candidate ``mention`` by row ``number`` and ``place``; non-PII has null ``kind``."""
    text, kind = F.col("row.text"), F.col("kind")
    candidates = (
        pii_rows.select(
            "number",
            F.posexplode(extract_candidate_mentions(text)).alias("place", "found"),
        )
        .select("number", "place", "found.*")
        .withColumn("entity", normalize_mention(F.col("mention"), kind))
    )
    name_words = pii_rows.select(
        "number",
        F.explode(extract_name_words(text)).alias("entity"),
        F.lit(True).alias("in_a_name"),
    )
    flagged = candidates.join(name_words, ["number", "entity"], "left")
    pii_kind = F.when(~is_name(kind) | F.col("in_a_name"), kind)
    return flagged.withColumn("kind", pii_kind).drop("in_a_name")


def _replace_mentions(
    pii_rows: DataFrame, mentions: DataFrame, surrogates: DataFrame
) -> DataFrame:
    """Return each ``row`` with surrogates substituted into its text, and its ``replacements``."""
    mention, kind = F.col("mention"), F.col("kind")
    join_keys = ["kind", "entity"]
    joined = skew_aware_join(
        mentions, surrogates, join_keys, "left", spread_by=["number", "place"]
    )
    formatted = format_surrogate(mention, kind, F.col("surrogate"))
    replacement = F.when(kind.isNull(), mention).otherwise(formatted).alias("surrogate")
    positioned = joined.select(
        "number", F.struct("place", F.struct(kind, replacement).alias("new"))
    )
    sorted_replacements = F.sort_array(F.collect_list("placed"))["new"].alias("written")
    per_row = (
        positioned.toDF("number", "placed").groupBy("number").agg(sorted_replacements)
    )

    segments = split_around_mentions(F.col("row.text"))
    interleaved = F.zip_with(
        segments, "written.surrogate", lambda a, b: F.concat_ws("", a, b)
    )
    return pii_rows.join(per_row, "number").select(
        F.col("row").withField("text", F.array_join(interleaved, "")).alias("row"),
        F.filter("written", lambda x: x.kind.isNotNull()).alias("replacements"),
    )
