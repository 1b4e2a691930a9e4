"""Secrets in texts: strong patterns, and weak parts that only count together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import stored

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
# Patterns reported by themselves, in the order in which spans with one start are listed.
STRONG = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
# Parts that are too common alone: an account name or key id, an unlabelled
# random string (with a digit, so that long words don't match), an address.
# The name may have a prefix that ends in an underscore.
WEAK = {
    "identifier": r"(?i:(?<![\p{L}\p{N}])(?:client_?id|account_?id|key_?id|user_?name|login)\b[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,})",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])[A-Za-z0-9+/_-]{16,}={0,2}",
    "endpoint": r"\b[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9._~:@-]+",
}
# What follows an address up to the end of its URL.
URL_REST = r"(?=([/?#][^\s\"'<>]*)?)"
# The parts that must stand near a weak candidate for it to be reported.
COMPLEMENTS = {"identifier": ["secret", "assign", "access"], "secret": ["identifier", "access"], "endpoint": ["secret", "assign"]}
MIN_ASSIGNED = 6


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """Find secrets, and link the parts of credentials written apart.

    Returns one row per row of ``docs``: ``id_col`` and ``spans``, an array of
    (start, rank, kind, end) in order, counted in code points with the end
    exclusive.  Strong kinds (:data:`STRONG`) are always reported; weak ones
    (:data:`WEAK`) only if a complementary part of the same document starts at
    most ``scope`` code points away, outside the weak part and its URL.  The path
    of another URL does not complete an address either.  Matches of a kind don't overlap.  Null and
    empty texts have no spans; repeated rows are searched each.
    """
    kinds = STRONG | WEAK
    text = F.coalesce(F.col(text_col), F.lit(""))

    def matches(pattern: str):
        """(characters before the match since the last one, the match), in order."""
        gaps = F.split(text, pattern, -1)
        pairs = F.arrays_zip(
            F.transform(F.slice(gaps, 1, F.size(gaps) - 1), F.char_length).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        )
        return F.when(text.rlike(pattern), pairs)

    rows = docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"),
        *[matches(p).alias(k) for k, p in kinds.items()],
        F.when(
            text.rlike(WEAK["endpoint"]),
            F.transform(F.regexp_extract_all(text, F.lit(WEAK["endpoint"] + URL_REST), F.lit(1)), F.char_length),
        ).alias("url_rest"),
    )
    rows = stored(rows, "credential-matches")
    found = None
    for rank, kind in enumerate(kinds):
        rest = F.col("url_rest") if kind == "endpoint" else F.lit(None).cast("array<int>")
        one = rows.select("doc", F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), rest.alias("rest"), F.posexplode(kind).alias("nth", "m"))
        found = one if found is None else found.union(one)
    so_far = Window.partitionBy("doc", "rank").orderBy("nth")
    length = F.char_length("m.match")
    found = (
        found.withColumn("end", F.sum(F.col("m.gap") + length).over(so_far))
        .withColumn("start", F.col("end") - length)
        .filter((F.col("kind") != "assign") | (F.char_length(F.regexp_extract("m.match", ASSIGNED, 2)) >= MIN_ASSIGNED))
        .withColumn("reach", F.col("end") + F.coalesce(F.get("rest", F.col("nth")), F.lit(0)))
    )
    before = Window.partitionBy("doc").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_url = F.coalesce(F.max(F.when(F.col("kind") == "endpoint", F.col("reach"))).over(before) > F.col("start"), F.lit(False))
    found = found.select("doc", "rank", "kind", "start", "end", "reach", in_url.alias("in_url"))
    found = stored(found, "credential-parts")

    # Interval join: a candidate meets the parts of its own and the adjacent scopes.
    cell = F.floor(F.col("start") / scope)
    parts = found.select(
        "doc", F.col("kind").alias("part"), F.col("start").alias("part_start"), F.col("end").alias("part_end"),
        (F.col("in_url") & (F.col("kind") == "secret")).alias("url_path"), cell.alias("cell"),
    )
    needs = F.create_map(*[x for k, v in COMPLEMENTS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    weak = found.filter(F.col("kind").isin(*WEAK)).withColumn("needs", needs[F.col("kind")])
    near = weak.withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    linked = near.join(
        parts,
        (near.doc == parts.doc) & (near.cell == parts.cell)
        & F.array_contains(near.needs, parts.part) & (F.abs(near.start - parts.part_start) <= scope)
        & ((parts.part_start >= near.reach) | (parts.part_end <= near.start))
        & ~((near.kind == "endpoint") & parts.url_path),
        "left_semi",
    )
    columns = ["doc", "rank", "kind", "start", "end"]
    reported = found.filter(F.col("kind").isin(*STRONG)).select(columns).union(linked.select(columns).distinct())
    spans = reported.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    return rows.select("doc", "id").join(spans, "doc", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )
