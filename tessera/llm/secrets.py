"""Finding credentials in text.

Three kinds are certain from their own shape: labelled assignments, access key ids and
long hexadecimal strings. Others are weak: a login name, an unlabelled random-looking
string or an endpoint means little alone. Those are reported only where the parts of one
credential meet, an identifier and a secret that start within ``reach`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.expressions import match_spans, numbered

# kind -> (pattern, group that holds the value, its least length), in report order. A run of
# one character class carries its least length in the pattern: ordinary words are full of
# short hexadecimal runs. An assignment can't, as a short one still uses up its text.
CERTAIN = {
    "assign": (
        "((?i)password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
        "((?-i)[A-Za-z0-9+/_.=-]+)", 2, 8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "ident": (
        "(?<![A-Za-z0-9])(?i:user(?:name)?|login|account|client_?id|access_?key_?id)"
        "[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9@._+-]+)", 1, 3,
    ),
    "key": (
        "(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
        "[A-Za-z0-9+/]{24,}+=*", 0, 24,
    ),
    "endpoint": ("(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\\s\"'<>]+", 0, 8),
}
KINDS = [*CERTAIN, *WEAK]
IDENTIFIERS = ("access", "ident")
SECRETS = ("assign", "hex", "key")
_SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _spans(text: Column, kind: str) -> Column:
    pattern, group, least = (CERTAIN | WEAK)[kind]
    long_enough = F.filter(
        match_spans(text, pattern, group), lambda m: F.length(m["value"]) >= least
    )
    return F.transform(long_enough, lambda m: F.struct(
        m["start"], F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), m["end"],
    ))


def _near(parts: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """The parts that start within ``reach`` characters of one of ``others`` in their text.

    Starts are compared block by block, each of ``others`` standing in its own and both
    neighbouring blocks. The semi-join stops at the first partner, so a text full of parts
    yields no pairs.
    """
    block = F.floor(F.col("start") / reach)
    left = parts.withColumn("block", block)
    right = others.select(
        F.col("row_id").alias("other_row"), F.col("start").alias("other_start"),
        F.explode(F.array(block - 1, block, block + 1)).alias("other_block"),
    )
    return left.join(right, on=[
        left.row_id == right.other_row, left.block == right.other_block,
        F.abs(left.start - right.other_start) <= reach,
    ], how="left_semi").drop("block")


def find_secrets(
    docs: DataFrame, reach: int = 300, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (doc_id, spans), the spans as
    array<struct<start, rank, kind, end>> in order of start and kind, counted in code
    points with the end exclusive.

    A null text is read as an empty one and has no spans. Repeated rows stay apart and get
    equal spans; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    certain = F.concat(*[_spans(text, k) for k in CERTAIN])
    # Most texts name no identifier; the remaining weak patterns are not tried on those.
    has_identifier = text.rlike(f"{WEAK['ident'][0]}|{CERTAIN['access'][0]}")
    weak = F.when(has_identifier, F.concat(*[_spans(text, k) for k in WEAK])).otherwise(
        F.array().cast(_SPANS)
    )
    found = numbered(docs.select(
        F.col(id_col).alias("doc_id"), certain.alias("certain"), weak.alias("weak")
    ))

    parts = found.where(F.size("weak") > 0).select(
        "row_id", F.inline(F.concat("certain", "weak"))
    )
    identifiers = parts.where(F.col("kind").isin(*IDENTIFIERS))
    secrets = parts.where(F.col("kind").isin(*SECRETS))
    linked_secrets = _near(secrets, identifiers, reach)
    linked = (
        _near(identifiers, secrets, reach)
        .unionByName(linked_secrets)
        .unionByName(_near(parts.where("kind = 'endpoint'"), linked_secrets, reach))
        .where(F.col("kind").isin(*WEAK))
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("start", "rank", "kind", "end")).alias("linked"))
    )
    return found.join(linked, on="row_id", how="left").select(
        "doc_id",
        F.sort_array(F.concat(
            "certain", F.coalesce("linked", F.array().cast(_SPANS))
        )).alias("spans"),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of some kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
