"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its phrases of `SHINGLE` words. The share of positions in which two signatures agree
estimates how much of their sets two documents have in common. The forest holds every signature in several sorted
orders, each beginning with other positions, so that near-duplicates stand close together in some of them.

A document is compared with its neighbours in every order, the documents that share the longest beginning with its
signature. How long that is adapts to the place: in a dense region neighbours agree in many positions, elsewhere in
`DEPTH`, the least that counts.

Documents that agree in the first `DEPTH` positions of an order form a region. The members of regions that the neighbours
leave in several groups are then joined on their rarest phrases. Two sets can only have `SIMILARITY` hundredths in common
if they share one of these, early enough in both for the rest to suffice, so no link between two groups is passed over.
Phrases of a template that all members hold come last and pair nothing.

Both steps only propose. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.texts import small_side
from policyflow.operators.components import linked_components
from policyflow.session import checkpoint_root

SHINGLE = 5

#: Two documents are linked if they share this part of the union of their sets, in hundredths.
SIMILARITY = 75

#: Sorted orders, and positions of the signature that open each of them and no other.
ORDERS, OWN_POSITIONS = 16, 4

#: Positions by which an order sorts: its own, then those that follow.
SORTED_POSITIONS = 12

#: Positions in which the members of a region agree. Sets with 3/4 in common share a region in one of 16 orders in all but 2 of 10^6 cases.
DEPTH = 2

#: Phrases are ordered by how common they are in one of `SAMPLE` documents, counted in 2^`TABLE_BITS` cells. Any order finds all links; a good one is fast.
SAMPLE, TABLE_BITS = 8, 20

_POSITIONS = ORDERS * OWN_POSITIONS
_ODD = np.random.default_rng(11).integers(2**63, size=_POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Shingler:
    """Turns texts into sorted arrays of phrase hashes, keeping the tables that this takes."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 2**64))

    def __call__(self, text: str | None) -> np.ndarray:
        """Distinct hashes of the text's phrases, A-Z lower-cased; the whole text is one phrase if it is shorter."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        joined = np.frombuffer(b" ".join(words), np.uint8)
        if len(joined) >= len(self.up):
            self._grow(2 * len(joined))
        # A phrase's hash is a polynomial of its bytes: the difference of two running sums, shifted to start at power 0.
        running = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum((joined + np.uint64(1)) * self.up[: len(joined)], out=running[1:])
        gaps = np.flatnonzero(joined == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.concatenate([gaps, [len(joined)]])
        n = max(1, len(words) - SHINGLE + 1)
        starts, ends = starts[:n], ends[-n:]
        h = (running[ends] - running[starts]) * self.down[starts]
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return np.unique(h ^ (h >> np.uint64(31)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set in each of `_POSITIONS` orders of all hashes, as 32-bit numbers."""
    smallest = np.full(_POSITIONS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(smallest, (shingles[i : i + 1024, None] * _ODD).min(axis=0), out=smallest)
    return (smallest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature): equal sets have equal set_a and set_b; the signature of an empty set is null."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            sets = [shingle(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_a": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "set_b": [int((s * (s >> np.uint64(7))).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "signature": [signature(s) if len(s) else None for s in sets],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"
    )


def _orders(signed: DataFrame) -> DataFrame:
    """(doc_id, region): one row for each sorted order."""
    rows = []
    for t in range(ORDERS):
        values = [F.get("signature", F.lit(t * OWN_POSITIONS + i)) for i in range(DEPTH)]
        rows.append(F.xxhash64(F.lit(t), *values))
    return signed.select("doc_id", F.explode(F.array(*rows)).alias("region"))


_FOUND = ["a", "b", "tree", "key"]


def _found(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(a), pa.array(b), pa.nulls(len(a), pa.int32()), pa.nulls(len(a), pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays(columns, _FOUND)


def _dense(orders: DataFrame) -> DataFrame:
    """The rows whose region has other members, with `members`, their number."""
    sizes = orders.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
    return orders.join(small_side(sizes), "region")


def _neighbours(signed: DataFrame) -> DataFrame:
    """(a, b): documents side by side in one of the sorted orders that agree in its first `DEPTH` positions."""
    ring = F.concat("signature", F.slice("signature", 1, SORTED_POSITIONS))
    places = [F.struct(F.lit(t).alias("tree"), F.slice(ring, t * OWN_POSITIONS + 1, SORTED_POSITIONS).alias("key")) for t in range(ORDERS)]
    rows = signed.select(F.explode(F.array(*places)).alias("place"), "doc_id").select("place.tree", "place.key", "doc_id")
    order = ["tree", "key", "doc_id"]

    def side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            both = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            tree, doc = both["tree"].to_numpy(), both["doc_id"].to_numpy()
            key = pa.compute.list_flatten(both["key"]).to_numpy().reshape(-1, SORTED_POSITIONS)[:, :DEPTH]
            near = (tree[1:] == tree[:-1]) & (key[1:] == key[:-1]).all(axis=1)
            yield _found(doc[1:][near], doc[:-1][near])
            first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1)
        for end in (first, last):
            if end:
                yield pa.RecordBatch.from_arrays([end["doc_id"], pa.nulls(1, pa.int64()), end["tree"], end["key"]], _FOUND)

    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = ordered.mapInArrow(side_by_side, "a long, b long, tree int, key array<int>").checkpoint()
    # The ends of the partitions, two of each, meet their neighbours here.
    after = Window.partitionBy("tree").orderBy("key", "a")
    ends = found.where("b is null").withColumn("b", F.lead("a").over(after)).withColumn("next", F.lead("key").over(after))
    ends = ends.where(F.slice("key", 1, DEPTH) == F.slice("next", 1, DEPTH))
    pairs = found.where("b is not null").select("a", "b").unionByName(ends.select("a", "b")).where("a != b")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _open_documents(dense: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, component): members of regions that hold several groups so far. Neighbours settle a region of two."""
    labelled = dense.where("members > 2").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    several = labelled.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("region").checkpoint()
    return labelled.join(small_side(several), "region", "left_semi").select("doc_id", "component").distinct()


def _commonness(texts: DataFrame) -> np.ndarray:
    """For each cell of phrase hashes, by their first bits, how common its phrases are, on a logarithmic scale."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle, total = Shingler(), np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[shingle(text) >> np.uint64(64 - TABLE_BITS)] += 1
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    counted = sample.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    table[counted["cell"].to_numpy()] = np.minimum(255, 8 * np.log2(1 + counted["n"].to_numpy()))
    return table


def _rare_phrase_pairs(opened: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): documents of different groups that may have `SIMILARITY` hundredths of their union in common, and all that have.

    Sets of x and y phrases need `SIMILARITY` / (100 + `SIMILARITY`) of x + y in common. In an order of all phrases, the
    first that they share must have so many behind it in both, itself included. That leaves the smaller set fewer phrases
    to begin with than the larger one: only those `lead`, and a phrase without a leading row pairs nothing.
    """
    texts = docs.select("doc_id", "text").join(small_side(opened), "doc_id")
    table = _commonness(texts)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingle = Shingler()
        for batch in batches:
            for doc, component, text in zip(batch["doc_id"], batch["component"], batch["text"], strict=True):
                own = shingle(text)
                own = own[np.argsort(table[own >> np.uint64(64 - TABLE_BITS)], kind="stable")]
                left = np.arange(len(own), 0, -1)
                first = 100 * left >= SIMILARITY * len(own)
                lead = (100 + SIMILARITY) * left >= 2 * SIMILARITY * len(own)
                row = {"doc_id": doc, "component": component, "size": len(own)}
                yield pd.DataFrame(row | {"left": left[first], "lead": lead[first], "phrase": own[first].view(np.int64)})

    # The phrases are worked out twice, which is cheaper than to write those that only one group holds.
    phrases = texts.mapInPandas(rarest, "doc_id long, component long, size int, left int, lead boolean, phrase long")
    ends = phrases.groupBy("phrase").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.max("lead").alias("led"))
    shared = ends.where("x != y and led").select("phrase").checkpoint()
    rows = phrases.join(small_side(shared), "phrase").checkpoint()

    # Of two groups, one at least is not the phrase's largest: a group of any size is joined with the others, not with itself.
    sizes = rows.groupBy("phrase", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("phrase").agg(F.max(F.struct("n", "component"))["component"].alias("largest")).checkpoint()
    marked = rows.join(small_side(largest), "phrase").withColumn("main", F.col("component") == F.col("largest")).drop("largest").checkpoint()
    lead, others = marked.where("lead").checkpoint(), marked.where("not main").checkpoint()
    pairs = _met(lead.where("not main"), marked).unionByName(_met(lead.where("main"), others))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _met(smaller: DataFrame, larger: DataFrame) -> DataFrame:
    """(a, b): rows of different groups that share a phrase and may share enough; `a` has the smaller set or, if equal, the smaller id."""
    one, two = small_side(smaller).alias("one"), larger.alias("two")
    sizes = F.struct("one.size", "one.doc_id") < F.struct("two.size", "two.doc_id")
    enough = (100 + SIMILARITY) * F.least("one.left", "two.left") >= SIMILARITY * (F.col("one.size") + F.col("two.size"))
    other = F.col("one.component") != F.col("two.component")
    met = one.join(two, (F.col("one.phrase") == F.col("two.phrase")) & other & sizes & enough)
    return met.select(F.col("one.doc_id").alias("a"), F.col("two.doc_id").alias("b"))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full sets have `SIMILARITY` hundredths of their union in common."""
    pairs = pairs.checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    texts = docs.select("doc_id", "text").join(small_side(needed), "doc_id", "left_semi")

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingle, last, kept = Shingler(), None, None
        for left, right in batches:
            out = []
            for x, y in zip(left, right, strict=True):
                if y != last:
                    last, kept = y, shingle(y)
                own = shingle(x)
                both = len(np.intersect1d(own, kept, assume_unique=True))
                out.append(100 * both >= SIMILARITY * (len(own) + len(kept) - both))
            yield pd.Series(out, dtype=bool)

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets have `SIMILARITY` hundredths of the union in common; component_id is the smallest
    doc_id that links reach, and the document that has it is kept. Words are parted by white space, without the case of
    A-Z. A text of fewer than `SHINGLE` words is one phrase. Null and blank texts have no set, are linked with nothing
    and are kept. Rows with the same doc_id count as one document. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    members = signed.where("n_shingles > 0")
    first = members.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = members.join(first, ["set_a", "set_b", "n_shingles"]).select("doc_id", "first").checkpoint()
    distinct = members.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature").checkpoint()

    dense = _dense(_orders(distinct)).checkpoint()
    links = _confirmed(_neighbours(distinct), docs).checkpoint()
    groups = linked_components(links).withColumnRenamed("node", "doc_id")
    more = _confirmed(_rare_phrase_pairs(_open_documents(dense, groups).checkpoint(), docs), docs)
    same = copies.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = linked_components(links.unionByName(more).unionByName(same))
    component = F.coalesce("component", "doc_id")
    return signed.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with the smallest doc_id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct().checkpoint()
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns)
