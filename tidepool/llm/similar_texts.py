"""Join documents that share most of their word shingles, by a token-group matrix.

Similar documents are put in groups, and the matrix says which tokens each group
has.  How many of a document's tokens a group has bounds how similar any of its
members can be, so only groups that pass the bound are opened and compared.  The
result is exact.

Only a document's rarest tokens go into the matrix.  Two documents whose sets overlap
enough must share some of those, whatever the order of tokens; counting them as rare
or common only saves work.  Tokens that the same documents hold, such as those of a
passage that many quote, stand in the matrix as one, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.storage import stored
from tidepool.llm.words import hashed_texts, mixed, shingle_sets

# One in so many of a document's tokens must be shared with a group to open it.
SHARED_SHARE = 32
# Shingles of a group that are compared in one task.
GROUP_SHINGLES = 400_000
# Rows of ids that are sent to every machine, about 30 bytes each.
BROADCAST_ROWS = 500_000
_COUNTED_SHINGLES = 2_000_000
_COMMON_SHINGLES = 200_000


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a set of this size shares with any similar one."""
    return -(-size * percent // 100)


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, sorted, with their counts.

    Each task counts its shingles some millions at a time and passes on those that
    repeat.
    """
    def repeated(found: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        often = counts >= 3
        return pa.RecordBatch.from_arrays(
            [pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], names=["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for _, hashes, ends in hashed_texts(batches):
            found += shingle_sets(hashes, ends, words)
            size += len(hashes)
            if size >= _COUNTED_SHINGLES:
                yield repeated(found)
                found, size = [], 0
        if found:
            yield repeated(found)

    top = (docs.select("doc_id", "text").mapInArrow(count, "token long, n long")
           .groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(_COMMON_SHINGLES).toArrow())
    tokens, counts = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(tokens)
    return tokens[order], counts[order]


def document_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, and its rarest ``tokens``.

    ``shared`` is how many of those a similar document has at least.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, words))
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("sum1", pa.int64()), ("sum2", pa.int64()),
                        ("shared", pa.int32()), ("tokens", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = common.value
        for ids, hashes, ends in hashed_texts(batches):
            rows = []
            for doc_id, shingles in zip(ids, shingle_sets(hashes, ends, words)):
                digest = [int(mixed(shingles + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)]
                overlap = least_overlap(len(shingles), percent)
                shared = min(1 + len(shingles) // SHARED_SHARE, overlap)
                if len(frequent) and len(shingles):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    weight = np.where(frequent[at] == shingles, counts[at], 0)
                    if weight.any():
                        shingles = shingles[np.lexsort((shingles, weight))]
                tokens = shingles[:len(shingles) - overlap + shared]
                rows.append((doc_id, len(shingles), *digest, shared, tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, sum1 long, sum2 long, shared int, tokens array<bigint>")


def _similar_in_groups(docs: DataFrame, asked: DataFrame, members: DataFrame, words: int, percent: int,
                       every_link: bool) -> DataFrame:
    """Links (a, b) of queries with members of the groups they ask.

    ``asked`` has query and group, ``members`` has node, group and n_shingles.  A
    large group is split, and its queries go to every part.  Where members are
    known to be connected, one link of a query per part is enough.
    """
    sizes = (members.groupBy("group").agg(F.sum("n_shingles").alias("total"))
             .select("group", F.ceil(F.col("total") / GROUP_SHINGLES).cast("int").alias("parts")))
    in_part = members.join(sizes, "group").select(
        F.col("node").alias("doc_id"), "group", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"),
        F.lit(False).alias("is_query"))
    to_parts = asked.join(sizes, "group").select(
        F.col("query").alias("doc_id"), "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(True).alias("is_query"))
    roles = stored(in_part.union(to_parts), "compared-texts")
    # Texts are shuffled only once where the list of those compared fits a broadcast.
    if roles.count() <= BROADCAST_ROWS:
        roles = F.broadcast(roles)
    roles = docs.select("doc_id", "text").join(roles, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        node, is_query, sets = [], table["is_query"].to_numpy(), []
        for ids, hashes, ends in hashed_texts(table.select(["doc_id", "text"]).to_batches()):
            node += ids
            sets += shingle_sets(hashes, ends, words)
        node, size = np.array(node), np.array([len(s) for s in sets])
        inside, queries = np.flatnonzero(~is_query), np.flatnonzero(is_query)
        links = []
        if len(inside) and len(queries):
            tokens, place = np.unique(np.concatenate([sets[i] for i in inside]), return_inverse=True)
            firsts = np.concatenate([[0], np.cumsum(size[inside])[:-1]])
            for q in queries:
                at = np.minimum(np.searchsorted(tokens, sets[q]), len(tokens) - 1)
                has = np.zeros(len(tokens), np.int64)
                has[at[tokens[at] == sets[q]]] = 1
                both = np.add.reduceat(has[place], firsts)
                similar = 100 * both >= percent * (size[inside] + size[q] - both)
                similar &= node[inside] != node[q]
                links += [(node[q], other) for other in node[inside[similar]][:None if every_link else 1]]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return roles.groupBy("group", "part").applyInArrow(compare, "a long, b long")


def _sizes_fit(size: str, least: str, largest: str, percent: int) -> Column:
    """Whether a set of one size can be similar to one whose size lies between two others."""
    return (F.col(size) * 100 >= F.col(least) * percent) & (F.col(largest) * 100 >= F.col(size) * percent)


def _can_be_similar(percent: int) -> Column:
    """Whether a token counts towards the ``shared`` ones that open a group for a document.

    Two similar sets of n and m shingles have ``overlap(m)`` in common at least.  All but
    ``shared`` of these fit into what follows a place that late in either set, so both
    hold ``shared`` of them before it.
    """
    n, shared = F.col("n_shingles"), F.col("shared")
    least = F.greatest("least_size", n * percent / 100)
    largest = F.least("largest_size", n * 100 / percent)

    def overlap(m: Column) -> Column:
        return (n + m) * percent / (100 + percent)

    return (_sizes_fit("n_shingles", "least_size", "largest_size", percent)
            & (F.col("at") < n - overlap(least) + shared) & (F.col("first_at") < largest - overlap(largest) + shared))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when the shingles they share are at least ``percent`` of
    those that either has.  ``component_id`` is the smallest doc_id reachable by
    links.  A document of fewer than ``words`` words has its whole sequence as one
    shingle; one without text or words links with nothing.  Documents of equal sets
    are compared once.  Other columns of ``docs`` are ignored.
    """
    key = ["n_shingles", "sum1", "sum2"]
    signed = stored(document_signatures(docs, words, percent), "shingles")
    nodes = signed.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    tokens = (signed.join(nodes.select("node"), F.col("doc_id") == F.col("node"))
              .select("node", F.posexplode("tokens").alias("at", "token")))
    # Tokens of one document alone link it with nothing.  Those with the same holders become
    # one passage; should a digest repeat, holders of either only seem to share more.
    holders = F.xxhash64(F.bit_xor(F.xxhash64("node")), F.min("node"), F.count("*"))
    several = tokens.groupBy("token").agg(F.count("*").alias("n"), holders.alias("passage")).where("n > 1")
    passages = stored(tokens.join(several, "token").groupBy("node", "passage").agg(
        F.min("at").alias("at"), F.count("*").alias("length"), F.sum("n").alias("n")), "shared-passages")

    # Groups: each document joins the most typical one among the holders of most of its
    # tokens, if the two are similar.  The more documents share its tokens, the more
    # typical it is, so that near copies of one text meet at the text itself.
    sizes = signed.select(F.col("doc_id").alias("node"), "n_shingles", "shared")
    typical = passages.groupBy("node").agg(F.sum("n").alias("n")).join(sizes, "node").select(
        "node", "n_shingles", "shared", (F.col("n") / F.col("n_shingles")).alias("typical"))
    passages = stored(passages.drop("n").join(typical, "node"), "typical-passages")
    leaders = passages.groupBy("passage").agg(F.max(F.struct("typical", -F.col("node"), "n_shingles", "shared")).alias("leader"))
    leaders = leaders.select("passage", (-F.col("leader.col2")).alias("group"), F.col("leader.n_shingles").alias("group_size"),
                             F.col("leader.shared").alias("group_shared"))
    passages = passages.drop("typical")
    best = (passages.join(leaders, "passage").where("node <> `group`").where(_sizes_fit("n_shingles", "group_size", "group_size", percent))
            .groupBy("node", "group").agg(F.sum("length").alias("n"), F.first("n_shingles").alias("n_shingles"),
                                          F.least(F.first("shared"), F.first("group_shared")).alias("least"))
            .where("n >= least")
            .groupBy("node", "n_shingles").agg(F.max_by("group", F.struct("n", -F.col("group"))).alias("group")))
    best = stored(best, "nearest-leaders")
    asked = best.select(F.col("group").alias("query"), "group").distinct()
    links = stored(_similar_in_groups(docs, asked, best, words, percent, every_link=True), "similar-pairs")
    grouped = connected_components(links)

    # The matrix of passages and groups, as far as groups share them.
    sizes = grouped.groupBy("component").count().select(F.col("component").alias("group"), F.col("count").alias("members"))
    placed = (passages.join(grouped, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
              .join(sizes, "group", "left").withColumn("members", F.coalesce("members", F.lit(1))))
    placed = stored(placed, "grouped-passages")
    matrix = placed.groupBy("passage", "group").agg(
        F.min("shared").alias("group_shared"), F.first("members").alias("members"),
        F.min("n_shingles").alias("least_size"), F.max("n_shingles").alias("largest_size"), F.min("at").alias("first_at"))
    several = matrix.groupBy("passage").agg(F.count("*").alias("groups")).where("groups > 1").select("passage")
    matrix = stored(matrix.join(several, "passage"), "passage-groups")
    theirs = matrix.select("passage", F.col("group").alias("other"), F.col("members").alias("others"), "group_shared", "least_size", "largest_size", "first_at")
    # Members of the smaller group ask the larger one.
    smaller = F.struct("members", "group") < F.struct(F.col("others").alias("members"), F.col("other").alias("group"))
    asked = (placed.join(theirs, "passage").where(smaller & _can_be_similar(percent))
             .groupBy("node", "other").agg(F.sum("length").alias("n"), F.least(F.min("shared"), F.min("group_shared")).alias("least"))
             .where("n >= least").select(F.col("node").alias("query"), F.col("other").alias("group")))
    asked = stored(asked, "open-groups")
    opened = (placed.select("node", "n_shingles", "group").distinct()
              .join(asked.select("group").distinct(), "group"))
    more = _similar_in_groups(docs, asked, opened, words, percent, every_link=False)
    component = connected_components(links.union(more))

    by_set = (nodes.join(component, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", *key).join(by_set, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
