"""A Merkle manifest of a document table, and proofs checked against its root.

Each document is a leaf.  The leaves of a source, by ``doc_id``, are hashed in
runs of 16, then the runs' hashes, up to one hash for the source.  The sources'
hashes are joined the same way into the root.  Who knows the root can tell
whether any document has changed from that document and the hashes beside its
path (its proof), without reading the others.

The tree is stored as one row per node: its children's hashes, its parent and
its place there.  A recursive query climbs from every run of leaves to the root
with one join for each level.  All leaves of a run share the path above it, so
one row climbs for 16 documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.shared import join_sized, shared_folder, stored
from obsflow.operators.keys import number_rows

FAN = 16
DIGEST = 64  # hexadecimal digits of one hash
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
TAMPERED = 5  # one document in so many is checked in an altered form
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Each step replaces a run's hashes by those of the node above and appends the
# hashes that stand beside the path, both as bytes.
CLIMB_SQL = """
WITH RECURSIVE climb (run, parent, place, folded, beside) AS (
    SELECT id, parent, place, folded, X'' FROM {runs}
    UNION ALL
    SELECT c.run, n.parent, n.place,
           transform(c.folded, h -> unhex(sha2(concat(substr(n.children, 1, 64 * c.place), lower(hex(h)),
                                                      substr(n.children, 64 * c.place + 65)), 256))),
           concat(c.beside, unhex(concat(substr(n.children, 1, 64 * c.place),
                                         substr(n.children, 64 * c.place + 65))))
    FROM climb c JOIN {nodes} n ON n.id = c.parent
)
SELECT run, folded AS reached, beside FROM climb WHERE parent IS NULL LIMIT ALL
"""


@dataclass
class Manifest:
    """``runs`` of up to 16 leaves, the ``nodes`` above them, one hash per source, and the root."""

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def leaf_hash(fields: dict[str, Column]) -> Column:
    """Hash of a row: each field's length in bytes and value, or ``-`` if null."""
    value = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[value(c) for c in fields.values()]), 256)


def _linked(nodes: DataFrame, sources: int) -> DataFrame:
    """Add ``id``, ``parent`` and ``place`` to nodes ``tree, level, number, width``.

    ``width`` is the number of nodes that the tree has at that level.  The last
    node of a source's tree goes on as a leaf of tree 0, which joins sources.
    """
    last = (F.col("width") == 1) & (F.col("tree") > 0)
    number, width = F.when(last, F.col("tree") - 1).otherwise(F.col("number")), F.when(last, sources).otherwise(F.col("width"))
    above = F.concat_ws(":", F.when(last, 0).otherwise(F.col("tree")),
                        F.when(last, 0).otherwise(F.col("level")) + 1, F.floor(number / FAN))
    return nodes.withColumns({"id": F.concat_ws(":", "tree", "level", "number"),
                              "parent": F.when(width > 1, above), "place": (number % FAN).cast("int")})


def _above(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that has several nodes left."""
    children = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "hash"))), lambda x: x["hash"]), "")
    return (nodes.where("width > 1")
            .groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("number") / FAN).alias("number"),
                     F.ceil(F.col("width") / FAN).alias("width"))
            .agg(children.alias("children")).withColumn("hash", F.sha2("children", 256)))


def _levels(leaves: DataFrame, widest: int) -> list[DataFrame]:
    levels = []
    while widest > 1:
        leaves = stored(_above(leaves))
        levels.append(leaves)
        widest = -(-widest // FAN)
    return levels


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``source, doc_id, leaf``; other columns stay with their leaf.

    Sources go by their bytes, null first.  Rows that share a ``doc_id`` go by
    their hash.  Leaves are numbered over all sources at once, so a source with
    most of the rows is spread over tasks like any other.
    """
    shared_folder(leaves.sparkSession)
    rows = leaves.withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    rows = number_rows(rows, ["source", "doc_id", "leaf"])
    sources = rows.groupBy("source").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = stored(number_rows(sources, ["source"], out="tree"))
    count, widest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    number = F.col("n") - F.col("first")
    names = [c for c in leaves.columns if c != "source"]
    runs = (join_sized(rows, sources, ["source"], "inner")
            .groupBy("tree", F.floor(number / FAN).alias("number"), "size")
            .agg(F.array_sort(F.collect_list(F.struct("n", *names))).alias("leaves"))
            .withColumn("children", F.array_join("leaves.leaf", ""))
            .withColumns({"hash": F.when(F.col("size") == 1, F.col("children")).otherwise(F.sha2("children", 256)),
                          "width": F.ceil(F.col("size") / FAN), "level": F.lit(1)}).drop("size"))
    runs = stored(_linked(runs, count))
    nodes = ["tree", "level", "number", "width", "hash"]
    inner = _levels(runs.select(*nodes), -(-widest // FAN))
    tops = stored(_union([runs, *inner], nodes, runs).where("width = 1"))
    leaves_of_top = tops.select(F.lit(0).cast("long").alias("tree"), F.lit(0).alias("level"),
                                (F.col("tree") - 1).alias("number"), F.lit(count).alias("width"), "hash")
    outer = _levels(leaves_of_top, count)
    root = (outer[-1] if outer else tops).select("hash").first()
    above = _union([*inner, *outer], [*nodes, "children"], runs)
    return Manifest(runs, stored(_linked(above, count).select("id", "parent", "place", "children")),
                    tops.select("tree", F.col("hash").alias("subroot")), root and root[0])


def _union(levels: list[DataFrame], columns: list[str], like: DataFrame) -> DataFrame:
    union = like.select(*columns).where("false")
    for level in levels:
        union = union.unionByName(level.select(*columns))
    return union


def prove(manifest: Manifest, found: str) -> DataFrame:
    """Check the column ``found``, each leaf's hash as it is now, against the root.

    Adds to each leaf ``subroot``, ``root``, ``proof_sha256`` (the hash of the
    hashes beside its path, from its run up), ``folded_root`` (what ``found``
    leads to) and ``verified``.
    """
    beside = lambda place: F.concat(F.substring("children", 1, DIGEST * place),
                                    F.substring("children", DIGEST * (place + 1) + 1, DIGEST * FAN))
    with_place = lambda leaf, place: F.concat(
        F.substring("children", F.lit(1), DIGEST * place), leaf[found],
        F.substring("children", DIGEST * (place + 1) + 1, F.lit(DIGEST * FAN)))
    lone = (F.size("leaves") == 1) & (F.col("hash") == F.col("children"))
    runs = manifest.runs.withColumn("folded", F.transform(
        "leaves", lambda leaf, place: F.unhex(
            F.when(lone, leaf[found]).otherwise(F.sha2(with_place(leaf, place), 256)))))
    # Unchanged leaves of a run all lead to the same hash, which climbs once.
    climbed = stored(manifest.runs.sparkSession.sql(
        CLIMB_SQL, runs=runs.select("id", "parent", "place", F.array_distinct("folded").alias("folded")),
        nodes=manifest.nodes))
    proofs = join_sized(runs.join(climbed.withColumnRenamed("run", "id"), "id"), manifest.subroots, ["tree"])
    each = proofs.select("children", "subroot", "folded", "reached", F.lower(F.hex("beside")).alias("beside"),
                         F.posexplode("leaves").alias("at", "leaf"))
    start = F.array_position(F.array_distinct("folded"), F.get("folded", F.col("at")))
    return each.select(
        "leaf.*", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.concat(beside(F.col("at")), "beside"), 256).alias("proof_sha256"),
        F.lower(F.hex(F.get("reached", (start - 1).cast("int")))).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def hashed_leaves(docs: DataFrame) -> DataFrame:
    """``source, doc_id, leaf, found`` for each document.

    ``found`` is the leaf as a reader meets it: in one document of five, by the
    checksum of its id, capital letters of the text have become small ones.
    """
    fields = {c: F.col(c) for c in FIELDS}
    altered = fields | {"text": F.translate("text", UPPER, LOWER)}
    hit = F.crc32(F.col("doc_id").cast("string")) % TAMPERED == 0
    return (docs.select("source", "doc_id", leaf_hash(fields).alias("leaf"),
                        F.when(hit, leaf_hash(altered)).alias("found"))
            .withColumn("found", F.coalesce("found", "leaf")))


def document_proofs(spark: SparkSession, location: str) -> DataFrame:
    """Every document's place in the manifest, and whether its present form fits."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select(*FIELDS)
    return prove(build(hashed_leaves(docs)), "found").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
