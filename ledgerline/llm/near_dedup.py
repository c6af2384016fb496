"""Near-duplicate detection: chosen-path set similarity join over word shingles.

Documents go down random trees. At a node, one or sometimes two places of the MinHash signature are chosen at random, and
documents with the same value there go on to the same child, so that similar documents are likely to stay together while
others part. A node small enough is compared exhaustively by signatures, and what looks similar is confirmed on the
full shingle sets. Independent trees are repeated to reach the recall. Equal sets are joined before and count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.joins import provably_small
from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import mix, shingle_sets
from ledgerline.session import checkpointed, ship_package

PLACES = 128  # places of a signature, of which branching uses the first BRANCHES
BRANCHES = 48
TREES = 12
NODE_ROWS = 4096  # a matrix of all pairs of a node takes 64 MB
DEPTH = 8

_random = np.random.default_rng(77)
_FACTORS = _random.integers(0, 2**32, (PLACES, 1), dtype=np.uint32) | np.uint32(1)
_MASKS = _random.integers(0, 2**32, (PLACES, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Minwise hashes of a set: 32 bits of the first BRANCHES for branching, and 8 bits of all PLACES for comparing.

    Branching needs the longer ones, or unlike sets would meet in a node by chance.
    """
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, ((values[at:at + 1024] ^ _MASKS) * _FACTORS).min(1), out=least)
    return least[:BRANCHES].tobytes(), mix(least.astype(np.uint64)).astype(np.uint8).tobytes()


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set by its content; None for the empty set."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def shingle_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, and for sets that aren't empty ``set``, ``places`` and ``signature``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_id(s), *(signature(s) if len(s) else (None, None))) for s in shingle_sets(batch.column(1), width)]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                                 names=["doc_id", "n_shingles", "set", "places", "signature"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sign, "doc_id long, n_shingles long, set long, places binary, signature binary"))


def _children(node: Column, threshold: float) -> Column:
    """The children a document goes to from a node: one, or two with the chance that keeps similar pairs alive."""
    def child(turn: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(BRANCHES)).cast("int")
        return F.xxhash64(node, place, F.substring("places", place * 4 + 1, F.lit(4)))

    second = F.pmod(F.xxhash64(node, F.lit("second")), F.lit(1000)) < int(1000 * (1 / threshold - 1))
    return F.when(second, F.array_distinct(F.array(child(0), child(1)))).otherwise(F.array(child(0)))


def _whole_groups(batches: Iterator[pa.RecordBatch], most: int = 20_000) -> Iterator[pa.Table]:
    """Rows sorted by their first column in tables that never cut a group of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), most):
            part = batch.slice(at, most)
            last = part.column(0)[-1]
            begin = int(np.searchsorted(part.column(0).to_numpy(), last.as_py()))
            if begin or (held and held[-1].column(0)[-1] != last):
                yield pa.Table.from_batches([*held, part.slice(0, begin)])
                held = []
            held.append(part.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def _join_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items and links between them, the smallest item each can reach."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for side in (labels[a], labels[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def likely_groups(nodes: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets within each node by signature; returns the groups (``group``, ``set``) that look similar.

    Signatures may fall short of the threshold by four standard errors, so that hardly any true link is lost. The same group
    found in several trees is returned once.
    """
    floor = threshold - 4 * (threshold * (1 - threshold) / PLACES) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            node, names = (table.column(i).to_numpy() for i in (0, 1))
            signs = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, PLACES)
            pairs, at, step = [], np.arange(len(node)), 0
            while len(at):
                step += 1
                at = at[at + step < len(node)]
                at = at[node[at] == node[at + step]]
                alike = at[(signs[at] == signs[at + step]).mean(1) >= floor]
                pairs.append((alike, alike + step))
            labels = _join_labels(len(node), *map(np.concatenate, zip(*pairs)))
            size = np.bincount(labels, minlength=len(node))
            keep = np.flatnonzero(size[labels] > 1)
            if len(keep):
                key = np.zeros(len(node), np.uint64)
                np.add.at(key, labels[keep], mix(names[keep].astype(np.uint64) + np.uint64(1)))
                yield pa.RecordBatch.from_arrays([pa.array(key[labels[keep]].astype(np.int64)), pa.array(names[keep])],
                                                 names=["group", "set"])

    rows = (nodes.join(signatures, "set").select("node", "set", "signature")
            .repartition("node").sortWithinPartitions("node"))
    return rows.mapInArrow(compare, "group long, set long").distinct()


def _linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs with 100 * intersection >= percent * union, by exact intersections."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[number] > 1
    owner, number = owner[shared], (np.cumsum(count > 1) - 1)[number[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    for low in range(0, int((count > 1).sum()), 4096):
        begin, end = np.searchsorted(number, [low, low + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[begin:end], number[begin:end] - low] = 1
        common += block @ block.T
    union = sizes[:, None] + sizes[None, :] - common
    return np.nonzero(np.triu((100 * common >= percent * union) & (sizes[:, None] > 0) & (sizes[None, :] > 0), 1))


def confirmed_links(groups: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each group by the full sets: (``group``, ``a``, ``b``), b being the smallest set that a reaches there."""
    members = groups.join(sets.select("set", "doc_id"), "set")
    needed = members.select("doc_id").distinct()
    if provably_small([needed], 1_000_000)[0]:
        needed = F.broadcast(needed)
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 1000):
            group, names = (table.column(i).to_numpy() for i in (0, 1))
            shingles = list(shingle_sets(table.column(2), width))
            found = []
            for rows in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
                # An id that several texts share brings them all; only the one that was asked for counts.
                rows = np.array([i for i in rows if set_id(shingles[i]) == names[i]], np.int64)
                rows = rows[np.unique(names[rows], return_index=True)[1]]
                if len(rows):
                    labels = _join_labels(len(rows), *_linked([shingles[i] for i in rows], percent))
                    found += zip(group[rows].tolist(), names[rows].tolist(), names[rows[labels]].tolist())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["group", "a", "b"])

    rows = (members.join(texts, "doc_id").select("group", "set", "text")
            .repartition("group").sortWithinPartitions("group"))
    return rows.mapInArrow(confirm, "group long, a long, b long")


def _dense_links(nodes: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int, node_rows: int) -> DataFrame:
    """All links that matter in nodes that no longer split because nearly all their sets are alike.

    The blocks of a node are compared together with its first set. Sets linked with that one are connected already, so only
    the others are compared with all blocks.
    """
    heads = nodes.groupBy("node").agg(F.min("set").alias("head"), F.ceil(F.count("*") / (node_rows // 2)).alias("blocks"))
    blocks = checkpointed(nodes.join(heads, "node").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks"))))
    group = F.xxhash64("node", "block").alias("group")
    with_head = blocks.select(group, F.explode(F.array("set", "head")).alias("set")).distinct()
    first = checkpointed(confirmed_links(with_head, sets, docs, width, percent))
    # The head is the smallest set of its node, so whatever is connected with it has it as b.
    apart = (blocks.withColumn("group", group)
             .join(first.select("group", F.col("a").alias("set"), "b"), ["group", "set"]).where("b <> head"))
    every = apart.select("node", F.col("block").alias("own"), "set",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pair = F.xxhash64("node", "own", "block").alias("group")
    asked = every.select("node", "own", "block").distinct()
    both = every.select(pair, "set").unionByName(blocks.join(asked, ["node", "block"]).select(pair, "set")).distinct()
    return first.unionByName(confirmed_links(both, sets, docs, width, percent))


def find_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, trees: int = TREES,
                     node_rows: int = NODE_ROWS, depth: int = DEPTH) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose sets of ``width``-word shingles are ``percent`` % alike.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept``, true
    for rows with that id. Texts without words, NULL ones included, are linked with nothing. Repeated rows are all kept or all
    dropped. A row with a NULL id is kept unless its text equals that of a row with an id. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    threshold = percent / 100
    signed = checkpointed(shingle_signatures(docs, width))
    sets = checkpointed(signed.where("set IS NOT NULL AND doc_id IS NOT NULL").groupBy("set")
                        .agg(F.min("doc_id").alias("doc_id"), F.first("places").alias("places"),
                             F.first("signature").alias("signature")))

    trunks = F.explode(F.array(*[F.lit(t).cast("long") for t in range(trees)])).alias("node")
    onward = F.explode(_children(F.col("node"), threshold)).alias("node")
    gone_on, leaves = sets.select("set", "places", trunks).select("set", onward), None
    for _ in range(depth):
        sizes = gone_on.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        nodes = checkpointed(gone_on.join(sizes, "node"))
        small = nodes.where(F.col("size") <= node_rows).select("node", "set")
        leaves = small if leaves is None else leaves.unionByName(small)
        rest = nodes.where(F.col("size") > node_rows).select("node", "set")
        if rest.isEmpty():
            break
        gone_on = checkpointed(rest.join(sets.select("set", "places"), "set").select("set", onward))
    groups = checkpointed(likely_groups(leaves, sets, threshold))
    links = confirmed_links(groups, sets, docs, width, percent)
    if not rest.isEmpty():
        links = links.unionByName(_dense_links(rest, sets, docs, width, percent, node_rows))

    found = connected_components(links.select("a", "b"))
    joined = (sets.select("set", "doc_id").join(found.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    names = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = joined.join(names, "component").select("set", "component_id")
    return (signed.select("doc_id", "n_shingles", "set").join(of_set, "set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; follows ``find_near_copies``."""
    dropped = find_near_copies(docs, width, percent).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped where 85 % of their three-word shingles agree."""
    return find_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=85)
