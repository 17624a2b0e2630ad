"""A tree of digests over a table, with a proof for each row that it belongs to the table.

Each row has a digest, its leaf.  The leaves of a source stand in the order of their ids, and
every three neighbours are hashed to one node until a single one is left, the source's root.
The sources' roots are hashed to the root of the table in the same way.

Trees are built by blocks of 3**HEIGHT neighbours.  Each block's top is a node of the tier
above, which is cut into blocks as well.  On the way down, blocks exchange what lies outside
them: the nodes of a block are cogrouped with the siblings on the way from the block's top to
the root, so a task handles no more than one block, whatever the size of its source.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import row_numbers
from marquee.session import checkpoint

WIDTH = 3
HEIGHT = 5
BLOCK = WIDTH**HEIGHT

NODE = "tree string, place bigint, size bigint, digest string"
#: Siblings before and after the node, level by level up to the root, as joined digests.
PATH = "tree string, place bigint, digest string, before array<string>, after array<string>, source_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field_text(column: Column) -> Column:
    """``-`` for null, else the number of bytes, a colon and the value."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: list[Column]) -> Column:
    """Digest of the values of a row."""
    return F.sha2(F.concat(*map(field_text, columns)), 256)


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block from its nodes up to its top; ``size`` is the number of nodes in the block's whole tier."""
    found = [nodes]
    while len(found) <= HEIGHT if size > BLOCK else len(found[-1]) > 1:
        below = found[-1]
        found.append([digest("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])
    return found


def siblings(found: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node in its run, and after it its ancestors in theirs."""
    before, after = [], []
    for nodes in found[:-1]:
        first = place - place % WIDTH
        before.append("".join(nodes[first:place]))
        after.append("".join(nodes[place + 1:first + WIDTH]))
        place //= WIDTH
    return before, after


def _top(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    size, first = int(block["size"].iloc[0]), int(block["place"].iloc[0])
    top = levels(block["digest"].tolist(), size)[-1][0]
    return pd.DataFrame({"tree": [block["tree"].iloc[0]], "place": [first // BLOCK], "size": [-(-size // BLOCK)], "digest": [top]})


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, and so on to one node for each tree."""
    tiers = [nodes]
    while True:
        tiers.append(checkpoint(tiers[-1].groupBy("tree", _block()).applyInPandas(_top, NODE)))
        if not tiers[-1].where("size > 1").limit(1).count():
            return tiers


def _block() -> Column:
    return F.expr(f"place div {BLOCK}").alias("block")


def _joined(finish: Callable[[pd.DataFrame, list[list[str]], pd.Series], pd.DataFrame]):
    """Give each block's nodes in order, its levels and its top's path to ``finish``."""
    def run(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return finish(block, levels(block["digest"].tolist(), int(block["size"].iloc[0])), outer.iloc[0])
    return run


def _paths(block: pd.DataFrame, found: list[list[str]], top: pd.Series) -> pd.DataFrame:
    """Paths of the block's nodes: inside the block, then that of its top."""
    own = [siblings(found, i) for i in range(len(block))]
    return pd.DataFrame({
        "tree": block["tree"], "place": block["place"], "digest": block["digest"],
        "before": [[*b, *top["before"]] for b, _ in own], "after": [[*a, *top["after"]] for _, a in own],
        "source_root": top["source_root"]})


def _down(nodes: DataFrame, tops: DataFrame, finish: Callable, shape: str) -> DataFrame:
    return (nodes.groupBy("tree", _block()).cogroup(tops.groupBy("tree", F.col("place").alias("block")))
            .applyInPandas(_joined(finish), shape))


def _proofs(root: str):
    def finish(block: pd.DataFrame, found: list[list[str]], top: pd.Series) -> pd.DataFrame:
        proofs, folded = [], []
        for i, node in enumerate(block["claimed"]):
            before, after = siblings(found, i)
            path = list(zip([*before, *top["before"]], [*after, *top["after"]], strict=True))
            proofs.append(digest("".join(b + a for b, a in path)))
            for b, a in path:
                node = digest(b + node + a)
            folded.append(node)
        return pd.DataFrame({"id": block["id"], "leaf": block["digest"], "subroot": top["source_root"], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})
    return finish


def verify_rows(docs: DataFrame, received: dict[str, str] | None = None, columns: tuple[str, ...] = ("source", "lang", "n_chars", "text"),
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per input row: id, ``leaf``, its source's ``subroot``, the table's ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``.

    The leaf is the digest of the id and ``columns``.  ``received`` names, for columns that came by another way,
    the column with the value received: from these values and the row's siblings follows ``folded_root``, and
    the row is verified if that is the root.  The proof is the digest of the siblings, from the leaf upwards.
    Rows with a null source are a source of their own, before all others.  In a source a null id comes first,
    and rows that share an id stand in the order of their leaves, so every row has its own place.
    """
    received = received or {}
    names = [id_col, *columns]
    leaves = checkpoint(docs.select(
        F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("tree"), F.col(id_col).alias("id"),
        row_digest([F.col(c) for c in names]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in names]).alias("claimed")))
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    nodes = row_numbers(leaves, ["id", "digest", "claimed"], "number", partition_by=["tree"]).join(sizes, "tree")
    nodes = nodes.withColumn("place", F.col("number") - 1).drop("number")

    sources = _tiers(nodes)
    subroots = checkpoint(row_numbers(sources[-1].select("tree", "digest"), ["tree"], "number"))
    tables = _tiers(subroots.select(F.lit("").alias("tree"), (F.col("number") - 1).alias("place"), F.lit(subroots.count()).alias("size"), "digest"))
    top = tables[-1].first()
    root = top["digest"] if top else ""

    none = F.array().cast("array<string>")
    paths = tables[-1].select("tree", "place", "digest", none.alias("before"), none.alias("after"), F.lit("").alias("source_root"))
    for tier in reversed(tables[:-1]):
        paths = _down(tier, paths, _paths, PATH)
    # The nodes of the table's tree are the tops of the sources' trees.
    paths = (paths.drop("tree").join(subroots.select("tree", (F.col("number") - 1).alias("place")), "place")
             .select("tree", F.lit(0).cast("bigint").alias("place"), "digest", "before", "after", F.col("digest").alias("source_root")))
    for tier in reversed(sources[1:-1]):
        paths = _down(tier, paths, _paths, PATH)
    shape = (f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string,"
             " folded_root string, verified boolean")
    return _down(nodes, paths, _proofs(root), shape).withColumnRenamed("id", id_col)
