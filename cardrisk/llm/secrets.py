"""Secrets in texts, judged by how many owners across the corpus hold the same value.

Patterns alone can't tell a leaked key from one that manuals print. A value that
many owners or repositories share is an example; a value that only one owner has, in one or few of
their repositories, may be live. Candidates are therefore counted over the whole
corpus by the hash of their value before they are judged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import stored

# Kind: pattern, the group that holds the secret itself, and its least length. The first three are the base kinds.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # Prefixes that hosting, chat and payment services give to their tokens, and signed web tokens.
    "issued": (
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abeoprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
        r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 16,
    ),
}
BASE_KINDS = ("assign", "access", "hex")
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
MIN_SHARED_OWNERS = 3
MIN_SHARED_REPOSITORIES = 10  # an owner may use a live value in a few repositories of their own
MIN_DISTINCT_CHARACTERS = 8


_BLOCK = 256  # matches whose lengths are added up together


def _named(column: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a column that is worked out once. Inside a lambda, a plain column is worked out for each element."""
    return F.element_at(F.transform(F.array(column), use), 1)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _spans(s: Column, kind: str) -> Column:
    """The spans of the matches in `s`, which holds `found`, `values` and the `gaps` before, between and after them.

    A match starts after all earlier steps, a step being a gap and its match. Steps are
    added up in blocks first, so that texts with very many matches take little longer.
    """
    steps = F.transform(s["found"], lambda match, i: F.length(F.get(s["gaps"], i)) + F.length(match))
    blocks = F.sequence(F.lit(0), F.floor(F.size(s["found"]) / _BLOCK).cast("int"))

    def located(steps: Column, offsets: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            start = F.get(offsets, block) + _sum(F.slice(steps, block * _BLOCK + 1, i % _BLOCK)) + F.length(F.get(s["gaps"], i))
            return F.struct(
                start.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"), (start + F.length(match)).alias("end"),
                F.lit(kind).alias("kind"), F.get(s["values"], i).alias("value"),
            )

        return F.transform(s["found"], span)

    def with_steps(steps: Column) -> Column:
        sums = F.transform(blocks, lambda k: _sum(F.slice(steps, k * _BLOCK + 1, F.lit(_BLOCK))))
        offsets = _named(sums, lambda sums: F.transform(blocks, lambda k: _sum(F.slice(sums, F.lit(1), k))))
        return _named(offsets, lambda offsets: located(steps, offsets))

    return _named(steps, with_steps)


def spans_of(text: Column, kind: str) -> Column:
    """The matches of one kind, left to right, with code-point offsets.

    Splitting at the pattern gives the text between matches, so a match starts after
    all earlier matches and gaps.
    """
    pattern, group, least = PATTERNS[kind]
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"),
        F.split(text, pattern, -1).alias("gaps"),
    )
    long_enough = F.filter(_named(parts, lambda s: _spans(s, kind)), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), long_enough).otherwise(F.array().cast(f"array<{SPAN}>"))


def ownership(candidates: DataFrame) -> DataFrame:
    """(value_hash, repositories, owners): in how many distinct ones each value occurs."""
    return candidates.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_shared_owners: int = MIN_SHARED_OWNERS,
    min_shared_repositories: int = MIN_SHARED_REPOSITORIES,
) -> DataFrame:
    """One row per document with the secrets in its whole text.

    `n_assign`, `n_access` and `n_hex` count the base kinds, and `base_sha256` is the
    digest of their spans; `spans` lists all spans as kind:start:end in code points, by
    start and then kind. `n_copied` counts spans whose value at least
    `min_shared_owners` owners or `min_shared_repositories` repositories have, and
    `n_live` the others that use at least eight different characters.

    A null text counts as empty; a null owner or repository is not counted as one.
    Repeated rows give repeated results. A document without an id gets its spans, but
    no `n_copied` and `n_live`.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    scanned = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(repository_col).alias("repository"),
            F.col(owner_col).alias("owner"),
            F.sort_array(F.concat(*[spans_of(text, kind) for kind in PATTERNS])).alias("spans"),
        ),
        "secret-spans",
    )
    candidates = scanned.select("id", "repository", "owner", F.explode("spans").alias("span")).select(
        "id", "repository", "owner", "span", F.sha2("span.value", 256).alias("value_hash")
    )
    copied = (F.col("owners") >= min_shared_owners) | (F.col("repositories") >= min_shared_repositories)
    live = ~copied & (
        F.size(F.array_distinct(F.split("span.value", ""))) >= MIN_DISTINCT_CHARACTERS
    )
    judged = (
        candidates.select("id", "span", "value_hash")
        .distinct()
        .join(ownership(candidates), "value_hash")
        .groupBy("id")
        .agg(
            F.count_if(live).alias("n_live"),
            F.count_if(copied).alias("n_copied"),
        )
    )
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.col("spans.kind")
    return scanned.join(judged, "id", "left").select(
        F.col("id").alias(id_col),
        *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_live", F.lit(0))).alias("n_live"),
        F.when(F.col("id").isNotNull(), F.coalesce("n_copied", F.lit(0))).alias("n_copied"),
    )
