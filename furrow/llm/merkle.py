"""Dataset manifests: a hash tree over documents, and short proofs for its leaves.

Every document is a leaf. The leaves of a source, in order of doc_id, are hashed
three by three up to the source's root, and the roots of all sources likewise up
to one root that names the whole dataset. Whoever knows that root can check any
document with the few digests that lie beside its path.

1. Leaves are sorted into ranges, and each range's place in its tree follows
   from the counts of those before it, so no task orders a whole source.
2. Trees grow six levels at a time. A page holds the records (digest, digests
   of its children) of up to 364 nodes above up to 729 leaves or roots of lower
   pages. Pages are written to the cluster's shared folder.
3. Requests for proofs descend from the root. All requests that share digits of
   their rank travel together: a page passes what lies beside its own path on to
   the pages below it, found by digest and rank. Within a page the base-three
   digits of a rank choose the child at each level, and the other children are
   collected. Reversed, the segments lead from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3
# Levels in a page, which so has at most 729 entries.
LEVELS = 6


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of one document: each value as its length in UTF-8 bytes, a
    colon and the value; a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with place, their rank from 0 within their tree in the given
    order, and depth, the levels of the tree above its leaves."""
    ranges, keys = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["tree", *order]
    # The high bits of such an id number the range, the low 33 the row within it.
    numbered = stored(rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "ranked")
    cut = F.shiftright("at", 33).alias("cut")
    # A tree has at most one row here for each range that it reaches into.
    parts = numbered.groupBy("tree", cut).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("cut").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "cut", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    powers = F.array(*[F.lit(FANOUT**i) for i in range(39)])
    return (
        numbered.withColumn("cut", cut)
        .join(parts, ["tree", "cut"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .withColumn("depth", F.size(F.filter(powers, lambda p: p < F.col("leaves"))))
        .drop("at", "cut", "shift", "leaves")
    )


def _records(entries: str, height: Column) -> Column:
    """All levels of a page, from its entries up to its one top node; each node
    as (digest, children)."""

    def parents(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        numbers = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / FANOUT).cast("int"))
        children = F.transform(numbers, lambda i: F.transform(F.slice(last, i * FANOUT + 1, FANOUT), lambda node: node["digest"]))
        digest = lambda c: F.sha2(F.array_join(c, "").cast("binary"), 256)
        return F.concat(levels, F.array(F.transform(children, lambda c: F.struct(digest(c).alias("digest"), c.alias("children")))))

    leaves = F.transform(entries, lambda e: F.struct(e["digest"].alias("digest"), F.array().cast("array<string>").alias("children")))
    return F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), 1, height), F.array(leaves), parents)


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The pages of all trees, the lowest first, from the trees' ranked leaves
    (tree, place, depth, digest, item)."""
    deepest = leaves.agg(F.max("depth")).first()[0] or 0
    pages, nodes = [], leaves
    for below in range(0, max(deepest, 1), LEVELS):
        entry = F.struct("place", "digest", *(["item"] if below == 0 else []))
        height = F.least(F.col("depth") - below, F.lit(LEVELS))
        grouped = nodes.groupBy("tree", "depth", F.floor(F.col("place") / FANOUT**LEVELS).alias("page")).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
        built = grouped.withColumn("levels", _records("entries", height))
        pages.append(stored(built.withColumn("digest", F.element_at(F.element_at("levels", -1), 1)["digest"]), "pages"))
        nodes = pages[-1].where(F.col("depth") > below + LEVELS).select("tree", "depth", F.col("page").alias("place"), "digest")
    return pages


def _tops(pages: list[DataFrame]) -> DataFrame:
    """The top page of each tree: (tree, level, page, digest)."""
    tops = [p.where(F.col("depth") <= LEVELS * (i + 1)).select("tree", F.lit(i).alias("level"), "page", "digest") for i, p in enumerate(pages)]
    for other in tops[1:]:
        tops[0] = tops[0].unionByName(other)
    return tops[0]


def _beside(levels: Column, entry: Column) -> Column:
    """What lies beside the path from a page's top down to one entry: at each
    level, the digit of the entry's rank selects one child and leaves the rest."""

    def unselected(level: Column) -> Column:
        over = F.pow(F.lit(FANOUT), level).cast("int")
        children = F.element_at(F.element_at(levels, level + 1), F.floor(entry / over).cast("int") + 1)["children"]
        digit = F.floor(entry % over / (over / FANOUT)).cast("int")
        return F.struct(F.array_join(F.slice(children, 1, digit), "").alias("before"), F.array_join(F.slice(children, digit + 2, FANOUT), "").alias("after"))

    height = F.size(levels) - 1
    return F.transform(F.slice(F.array(*map(F.lit, range(LEVELS, 0, -1))), LEVELS + 1 - height, height), unselected)


def _descended(pages: list[DataFrame], start: DataFrame, *kept: str) -> DataFrame:
    """The leaves of all trees (item, digest) with the path from the root, from
    the trees' top pages (tree, level, page, digest, path and ``kept``)."""
    paths = None
    for level in reversed(range(len(pages))):
        here = start.where(F.col("level") == level).drop("level")
        paths = here if paths is None else here.unionByName(paths)
        beside = F.transform("entries", lambda e, i: F.struct(e.alias("entry"), _beside(F.col("levels"), i).alias("beside")))
        found = paths.join(pages[level].drop("depth"), ["tree", "page", "digest"]).select("tree", "path", *kept, F.explode(beside).alias("found"))
        entry = F.col("found.entry")
        paths = found.select(
            "tree", entry["place"].alias("page"), entry["digest"].alias("digest"), F.concat("path", "found.beside").alias("path"), *kept,
            *([entry["item"].alias("item")] if level == 0 else []),
        )
    return paths


@dataclass
class Manifest:
    """The hash trees of all sources, and the tree over their roots."""

    documents: list[DataFrame]
    sources: list[DataFrame]

    def records(self) -> DataFrame:
        """Each inner node once: its digest and those of its children."""
        levels = [p.select(F.explode(F.flatten("levels")).alias("node")) for p in self.documents + self.sources]
        for other in levels[1:]:
            levels[0] = levels[0].unionByName(other)
        return levels[0].select("node.*").where(F.size("children") > 0).dropDuplicates(["digest"])

    def proofs(self) -> DataFrame:
        """One row for each document: the columns kept with it, its leaf, the
        subroot of its source, the root, and the path from leaf to root as the
        digests before and after it at each level."""
        nothing = F.array().cast("array<struct<before:string,after:string>>")
        top = _tops(self.sources).withColumns({"path": nothing, "root": F.col("digest")})
        subroots = _descended(self.sources, top, "root").select(F.col("item.of").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
        start = _tops(self.documents).join(subroots, "tree").withColumn("subroot", F.col("digest"))
        found = _descended(self.documents, start, "root", "subroot")
        return found.select("item.*", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("path"))


def manifest(docs: DataFrame, *kept: str) -> Manifest:
    """The manifest of ``docs`` (doc_id, source, lang, n_chars, text).

    Documents without a source form one of their own, before all others. Within
    a source, documents without an id come first and equal ids are ordered by
    digest. Repeated rows are leaves of their own; no documents give no root.
    Proofs carry doc_id and the columns named by ``kept``; others are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    item = F.struct("doc_id", *kept).alias("item")
    # A number for each row lets any number of equal rows be split.
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest(*FIELDS).alias("digest"), item, F.monotonically_increasing_id().alias("row"))
    documents = _grown(_ranked(stored(leaves, "leaves"), "doc_id", "digest", "row").drop("doc_id", "row"))
    roots = _tops(documents).select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("of")).alias("item"), F.col("tree").alias("of"))
    return Manifest(documents, _grown(_ranked(roots, "of").drop("of")))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf digest leads to along a proof's path."""
    return F.aggregate(path, F.col(leaf), lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]).cast("binary"), 256))


def path_digest(path: str = "path") -> Column:
    """One digest of all digests along a proof's path."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), "").cast("binary"), 256)
