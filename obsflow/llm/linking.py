"""Components of similar sets, found from inverted lists that similar sets share.

The caller posts each set under keys chosen so that any two similar sets share
one.  Short lists are paired, and a cheap test drops most pairs.  A long list,
as near copies of one text make, has a leader: the set that is in most long
lists, so that the lists of one group agree on it.  Each member is compared
with its leader, which merges most of the group in one step.

All else is compared in blocks.  First the caller's sketches of two blocks tell
which sets have any possible partner; others, like texts that share a passage
only, go no further.  For what a leader then leaves open, two blocks of sets make
one matrix product that counts all their shared members at once, and a task
passes on no more links than it has sets.  So no link is lost, yet the pairs of
a group are never written out as rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.components import connected_components
from obsflow.llm.shared import join_sized, stored
from obsflow.llm.shingles import ShingleHasher, by_length

SHORT_LIST = 24        # members up to which a list is paired
BLOCK_SETS = 1024      # sets of a block, on average
BLOCK_MEMBERS = 1 << 20  # members of all sets of a block, on average
COLUMNS = 1 << 12      # shared members that are multiplied at once


def similar(a, b, both, percent: int):
    """Whether sets of sizes ``a`` and ``b`` with ``both`` in common are similar enough."""
    return 100 * both >= percent * (a + b - both)


def short_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of short lists ``token, node, size`` that fit in size."""
    a, b = lists.toDF("token", "a", "_a"), lists.toDF("token", "b", "_b")
    return (a.join(b, "token").where(F.col("a") < F.col("b"))
            .where(100 * F.least("_a", "_b") >= percent * F.greatest("_a", "_b")).select("a", "b").distinct())


def with_widths(lists: DataFrame) -> DataFrame:
    """Add the ``width`` of its list to each row ``token, node, size``."""
    widths = lists.groupBy("token").agg(F.count(F.lit(1)).alias("width")).where("width > 1")
    return lists.select("token", "node", "size").join(widths, "token").select("token", "node", "size", "width")


def leaders(lists: DataFrame) -> DataFrame:
    """``node, leader`` for the members of long lists ``token, node``."""
    weights = lists.groupBy("node").agg(F.count(F.lit(1)).alias("weight"))
    weighed = lists.join(weights, "node")
    leader = weighed.groupBy("token").agg(
        F.max(F.struct("weight", F.xxhash64("node").alias("order"), "node"))["node"].alias("leader"))
    return lists.join(leader, "token").select("node", "leader").distinct()


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets ``node, found`` are similar enough."""
    first = join_sized(sets.toDF("a", "_a"), pairs, ["a"], "inner")
    both = F.size(F.array_intersect("_a", "_b"))
    return (first.join(sets.toDF("b", "_b"), "b")
            .where(similar(F.size("_a"), F.size("_b"), both, percent)).select("a", "b"))


def relabel(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components ``node, root`` that the links ``a, b`` join."""
    ends = (join_sized(join_sized(links, roots.toDF("a", "_a"), ["a"]), roots.toDF("b", "_b"), ["b"])
            .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
    merged = stored(connected_components(ends).toDF("root", "_root"))
    return stored(join_sized(roots, merged, ["root"]).select("node", F.coalesce("_root", "root").alias("root")))


def _shared_members(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``first`` has in common with each of ``second``."""
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])) for x in (first, second)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    held = []
    for members, owner in sides:
        at = np.searchsorted(common, members)
        at[at == len(common)] = 0
        keep = common[at] == members if len(common) else np.zeros(len(members), bool)
        order = np.argsort(at[keep], kind="stable")
        held.append((at[keep][order], owner[keep][order]))
    total = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, len(common), COLUMNS):
        parts = []
        for (at, owner), sets in zip(held, (first, second), strict=True):
            low, high = np.searchsorted(at, (start, start + COLUMNS))
            part = np.zeros((len(sets), COLUMNS), np.float32)
            part[owner[low:high], at[low:high] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def _sides(table: pa.Table):
    """Row numbers of the two blocks of a table, and the arrays in ``found``."""
    side, found = table.column("side").to_numpy(), table.column("found").combine_chunks()
    arrays = np.split(found.flatten().to_numpy(), found.offsets.to_numpy()[1:-1] - found.offsets[0].as_py())
    one, other = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    return one, other if len(other) else one, arrays


def _hopeful(close):
    """Members of two blocks that have a possible partner in the other."""
    def members(table: pa.Table) -> pa.Table:
        one, other, sketches = _sides(table)
        sizes = table.column("size").to_numpy()
        keep = np.zeros(len(sizes), bool)
        if len(one):
            near = close(sizes[one], [sketches[i] for i in one], sizes[other], [sketches[i] for i in other])
            near &= one[:, None] != other
            keep[one[near.any(axis=1)]] = True
            keep[other[near.any(axis=0)]] = True
        return table.select(["node", "leader"]).filter(pa.array(keep))
    return members


def _block_links(percent: int):
    """Links between the components of two blocks, as a forest.

    A link found joins two components, so that later ones between the two are
    not passed on.
    """
    def links(table: pa.Table) -> pa.Table:
        one, other, sets = _sides(table)
        nodes, roots = table.column("node").to_numpy(), table.column("root").to_numpy()
        out, joined = [], {}

        def root_of(x):
            while x in joined:
                x = joined[x]
            return x

        if len(one):
            both = _shared_members([sets[i] for i in one], [sets[i] for i in other])
            sizes = np.array([len(s) for s in sets])
            near = similar(sizes[one][:, None], sizes[other], both, percent)
            near &= roots[one][:, None] != roots[other]
            for i, j in np.argwhere(near):
                a, b = root_of(roots[one[i]]), root_of(roots[other[j]])
                if a != b:
                    joined[a] = b
                    out.append((nodes[one[i]], nodes[other[j]]))
        a, b = zip(*out) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return links


def in_blocks(members: DataFrame, function, schema: str) -> DataFrame:
    """``function`` of each two blocks of a group's ``members``, and of each block alone.

    ``members`` have ``leader``, ``node`` and an array ``found``; a column
    ``side`` tells the two blocks apart.
    """
    members = stored(members)
    counts = members.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("found")).alias("held"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("held") / BLOCK_MEMBERS)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(counts.select("leader", blocks.alias("blocks")), "leader").withColumn("own", own)
    # Each block meets itself and every other one; the lower number comes first.
    met = placed.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (met.select(*members.columns, F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"),
                       F.when(F.col("own") > F.col("met"), 1).otherwise(0).alias("side"))
            .groupBy("leader", "i", "j").applyInArrow(function, schema))


def linked(lists: DataFrame, roots: DataFrame, links: DataFrame, possible: Callable[[DataFrame], DataFrame],
           sketches: DataFrame, close: Callable, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Merge components ``node, root`` until no list holds similar sets of two.

    ``lists`` are ``token, node, size, width`` without repeats.  ``possible`` drops pairs
    ``a, b`` that cannot be similar, and ``close`` tells the same for all pairs of
    two lists of sizes and of ``sketches`` (``node, size, found``).  ``sets_of`` returns ``node, found`` (the
    distinct members) for given nodes.  ``links`` are known beforehand.
    """
    pairs = stored(possible(short_pairs(
        lists.where(F.col("width").between(2, SHORT_LIST)).select("token", "node", "size"), percent)))
    groups = stored(leaders(lists.where(F.col("width") > SHORT_LIST).select("token", "node")))
    groups = stored(in_blocks(groups.join(sketches, "node"), _hopeful(close), "node long, leader long").distinct())
    led = stored(possible(groups.where("node <> leader").toDF("a", "b")))
    wanted = pairs.select("a").union(pairs.select("b")).union(groups.select("node")).toDF("node").distinct()
    sets = stored(sets_of(stored(wanted)))
    roots = relabel(roots, links.union(compare(stored(pairs.union(led).distinct()), sets, percent)))

    groups = join_sized(groups, roots, ["node"], "inner")
    open_groups = stored(groups.groupBy("leader").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                         .where("least <> most").select("leader"))
    rest = join_sized(groups, open_groups, ["leader"], "inner").select("leader", "node", "root")
    return relabel(roots, stored(in_blocks(rest.join(sets, "node"), _block_links(percent), "a long, b long")))


def sets_of_texts(texts: DataFrame, nodes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that gives the sets of nodes, made from one text for each.

    ``texts`` are ``doc_id, text``, ``nodes`` are ``node, least`` with the
    ``doc_id`` whose text to read.  Texts that are not asked for are not moved
    where few are.
    """
    def sets(wanted: DataFrame) -> DataFrame:
        ids = stored(join_sized(nodes.select("node", F.col("least").alias("doc_id")), wanted, ["node"], "inner")
                     .where("doc_id is not null"))
        return (join_sized(texts, ids, ["doc_id"], "inner").select("node", "text")
                .mapInArrow(_sets, "node long, found array<long>"))
    return sets


def set_hash(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def _sets(batches):
    """Sets of documents (node, text); another text under the same doc_id is left out."""
    hasher = ShingleHasher()
    for batch in by_length(batches):
        found = [hasher.shingles(text.as_py()) for text in batch.column(1)]
        same = [i for i, (f, node) in enumerate(zip(found, batch.column(0).to_pylist(), strict=True))
                if len(f) and set_hash(f) == node]
        if same:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(same)), long_lists([found[i] for i in same])], ["node", "found"])


def long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).view(np.int64)))


def named(profiles: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least ``doc_id`` of each component.

    A document without a set stands alone.  A null ``doc_id`` never names a
    component unless all of it is null.
    """
    names = roots.join(nodes, "node").groupBy("root").agg(F.min("least").alias("component_id"))
    return profiles.join(roots.join(names, "root"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


ship_by_value(__name__)
