"""Secrets in texts, told apart from published examples by how widely each value is copied.

A value that looks like a credential may be a documentation example that many
projects paste, or a real one that somebody leaked.  The text alone can't tell,
but the corpus can: an example turns up under many owners, a leaked credential
under one or a few.  All work is in DataFrame expressions; values enter shuffles
as hashes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ordermill.llm.common import durable, spare_name

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
# Pattern of each kind and the group that holds the value, in the order spans are listed.
KINDS = {
    "assign": (ASSIGNED, 1),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
# People choose the values of these names, so any value may be real; programs make those of the others.
CHOSEN = r"(?i)^(password|passwd|secret)"
LIVE = "live"
# A value seen under more owners than this is a published example.
MAX_OWNERS = 3
MASK = "[secret]"


def _plausible(kind: str, match: Column, value: Column) -> Column:
    """Whether a value may be a real credential, by its kind and mix of characters; its length does not matter."""
    digit, letter = value.rlike("[0-9]"), value.rlike("[A-Za-z]")
    if kind == "assign":
        return match.rlike(CHOSEN) | digit | (value.rlike("[a-z]") & value.rlike("[A-Z]"))
    return letter if kind == "access" else digit & letter


def _matches(text: Column, kind: str) -> Column:
    """Every match of ``kind`` in order, with the characters between it and the match before; one tail entry."""
    pattern, group = KINDS[kind]

    def entry(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            F.char_length(gap).alias("gap"),
            F.char_length(match).alias("size"),
            F.char_length(value).alias("value_size"),
            F.sha2(value, 256).alias("value_hash"),
            _plausible(kind, match, value).alias("plausible"),
        )

    return F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), entry)


def _scan(docs: DataFrame, id_col: str, text_col: str, repo: Column, owner: Column) -> tuple[DataFrame, DataFrame]:
    """All documents, one row each with a row number, and the secrets in them with positions and ``live``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    scanned = durable(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.col(id_col), text).alias("text_key"),
        repo.cast("string").alias("repo"),
        owner.cast("string").alias("owner"),
        F.filter(F.concat(*(_matches(text, k) for k in KINDS)), lambda m: m["size"].isNotNull()).alias("matches"),
    ))
    so_far = W.partitionBy("row", "kind").orderBy("pos")
    found = durable(
        scanned.where(F.size("matches") > 0)
        .select("row", "doc_id", "text_key", "repo", "owner", F.posexplode("matches").alias("pos", "m"))
        .select("row", "doc_id", "text_key", "repo", "owner", "pos", "m.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where((F.col("kind") != "assign") | (F.col("value_size") >= MIN_ASSIGNED_CHARS))
    )
    return scanned, found


def value_spread(found: DataFrame) -> DataFrame:
    """Under how many distinct owners each value hash occurs; where the owner is unknown, each repository counts as one."""
    known = F.col("owner").isNotNull()
    return found.groupBy("value_hash").agg(
        F.count_distinct(F.struct(known, F.when(known, F.col("owner")).otherwise(F.col("repo")))).alias("owners")
    )


def _with_live(found: DataFrame, max_owners: int) -> DataFrame:
    """``found`` with ``live``.  The spread is stored first: Spark splits a widely copied value in a join only then."""
    spread = durable(value_spread(found.where("plausible")).withColumn("few_owners", F.col("owners") <= max_owners))
    return found.join(spread, "value_hash", "left").withColumn(
        "live", F.col("plausible") & F.coalesce("few_owners", F.lit(False))
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo: Column | None = None,
    owner: Column | None = None,
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """One row per document with the secrets in its whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans of each kind;
    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start and
    kind, and ``base_sha256`` is the SHA-256 of that list without ``live`` spans.
    A ``live`` span marks a plausible credential found under at most
    ``max_owners`` owners; ``n_examples`` counts those that more owners share.  ``repo`` and ``owner`` say where a document comes from; by
    default each document is its own repository and ``source`` its owner.  Where
    the owner is NULL, the repository counts as one.

    NULL and empty texts have no spans.  Repeated rows and NULL ids keep their
    own rows.  Other columns are ignored.
    """
    repo = F.col(id_col) if repo is None else repo
    owner = F.col("source") if owner is None else owner
    scanned, found = _scan(docs, id_col, text_col, repo, owner)
    order = {kind: k for k, kind in enumerate([*KINDS, LIVE])}

    def span(kind: Column, rank: Column, size: str) -> Column:
        start = F.col("end") - F.col(size)
        return F.struct(start.alias("start"), rank.alias("rank"),
                        F.concat_ws(":", kind, start, F.col("end")).alias("span"))

    rank = F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), F.col("kind"))
    spans = _with_live(found, max_owners).groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS),
        F.sort_array(F.collect_list(span(F.col("kind"), rank, "size"))).alias("base"),
        F.sort_array(F.collect_set(F.when(F.col("live"), span(F.lit(LIVE), F.lit(order[LIVE]), "value_size"))))
        .alias("added"),
        F.count_distinct(F.when(F.col("plausible") & ~F.col("live"), F.col("value_hash"))).alias("n_examples"),
    )
    none = F.lit(0).cast("long")
    joined = F.concat_ws(",", F.col("base.span"))
    return scanned.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", none).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined, 256).alias("base_sha256"),
        F.coalesce(F.concat_ws(",", F.sort_array(F.concat("base", "added"))["span"]), F.lit("")).alias("spans"),
        F.coalesce(F.size("added").cast("long"), none).alias("n_live"),
        F.coalesce("n_examples", none).alias("n_examples"),
    )


def mask_live_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo: Column | None = None,
    owner: Column | None = None,
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """``docs`` with every live secret in the texts replaced by ``[secret]``; published examples stay.

    All rows and columns are kept; only texts that hold a live secret change.
    Documents without any candidate are passed on without a shuffle.
    """
    repo = F.col(id_col) if repo is None else repo
    owner = F.col("source") if owner is None else owner
    _, found = _scan(docs, id_col, text_col, repo, owner)
    of_text, of_id, marked = (spare_name(docs, c) for c in ("_key", "_id", "_spans"))
    before = W.partitionBy("row").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    spans = (
        _with_live(found, max_owners).where("live")
        .select("row", F.col("text_key").alias(of_text), F.col("doc_id").alias(of_id),
                (F.col("end") - F.col("value_size")).alias("start"), "end")
        .distinct()
        .withColumn("from", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("row", of_text, of_id)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "from"))).alias(marked))
        .dropDuplicates([of_text, of_id])
        .drop("row")
    )
    text = F.col(text_col)
    has_candidate = F.coalesce(text.rlike("|".join(p for p, _ in KINDS.values())), F.lit(False))

    def kept(s: Column) -> Column:
        piece = F.concat(text.substr(s["from"].cast("int") + 1, (s["start"] - s["from"]).cast("int")), F.lit(MASK))
        return F.when(s["start"] >= s["from"], piece).otherwise("")

    rest = text.substr(F.array_max(F.col(f"{marked}.end")).cast("int") + 1, F.char_length(text))
    masked = F.concat(F.array_join(F.transform(marked, kept), ""), rest)
    holding = docs.where(has_candidate)
    key = F.xxhash64(F.col(id_col), text)
    changed = holding.join(spans, (key == F.col(of_text)) & F.col(id_col).eqNullSafe(F.col(of_id)), "left").select(
        *(F.when(F.col(marked).isNull(), text).otherwise(masked).alias(c) if c == text_col else F.col(c)
          for c in docs.columns)
    )
    return docs.where(~has_candidate).union(changed)
