"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles. Texts whose fingerprints differ in two
bits or fewer belong together.

To find such pairs without comparing all, a fingerprint is cut into three
segments. Two differing bits leave at least one segment equal, and another
with two errors at most. The binary Golay code has a codeword within three bits
of any 23-bit vector, and two vectors at most two bits apart always share one
of the codewords within four bits of each. So the equal segment together with
the index of a nearby codeword of the other segment is a key that both
fingerprints have. A fingerprint has up to 18 such keys. Fingerprints with a
common key are joined and their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from .frames import carry
from .graph import components

SHINGLE = 3
SEED = 42
#: Fingerprints with one key up to which all pairs are compared.
CROWD = 64

#: First bit and width of each segment; a codeword has 23 bits.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: (segment that must be equal, segment that is decoded).
PAIRED = ((0, 1), (1, 0), (2, 0))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011


def fingerprint(text: str) -> int:
    """The SimHash of a text's word shingles; a text without words has 0."""
    words = text.encode().lower().split()
    if len(words) < SHINGLE:
        shingles: Iterator[bytes] = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * votes > len(hashes)).tolist())


def fingerprints(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The fingerprint of every document as a signed 64-bit integer. A null text has 0."""

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        prints = np.array([fingerprint(v.as_py() or "") for v in batch["text"]], np.uint64)
        return {"fingerprint": pa.array(prints.view(np.int64))}

    return carry(docs, id_column, text, run, "fingerprint long")


@lru_cache(maxsize=1)
def nearby_errors() -> np.ndarray:
    """For each syndrome, the differences to all codewords within four bits (six at most; the first repeats)."""

    def syndrome(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY << (bit - 11)
        return value

    found: dict[int, list[int]] = {}
    single = [syndrome(1 << i) for i in range(23)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            s = 0
            for i in places:
                s ^= single[i]
            found.setdefault(s, []).append(sum(1 << i for i in places))
    return np.array([(found[s] + found[s][:1] * 6)[:6] for s in range(1 << 11)], np.uint64)


def codeword_indices(vectors: np.ndarray) -> np.ndarray:
    """The 12 data bits of every codeword near each 23-bit vector: six columns, repeats included."""
    left = vectors.copy()
    for bit in range(22, 10, -1):
        left ^= (left >> np.uint64(bit) & np.uint64(1)) * np.uint64(GOLAY << (bit - 11))
    return (vectors[:, None] ^ nearby_errors()[left.astype(np.int64)]) >> np.uint64(11)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        segment = [prints >> np.uint64(at) & np.uint64((1 << width) - 1) for at, width in SEGMENTS]
        for which, (equal, decoded) in enumerate(PAIRED):
            indices = np.sort(codeword_indices(segment[decoded]), axis=1)
            new = np.ones(indices.shape, bool)
            new[:, 1:] = indices[:, 1:] != indices[:, :-1]
            keys = np.uint64(which << 35) | segment[equal][:, None] << np.uint64(12) | indices
            owner = np.broadcast_to(prints[:, None], new.shape)
            yield pa.RecordBatch.from_pydict(
                {"key": pa.array(keys[new].view(np.int64)), "fingerprint": pa.array(owner[new].view(np.int64))}
            )


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those two bits apart or fewer.

    Where at most ``CROWD`` fingerprints share a key, all pairs are compared.
    Fuller keys would need too many comparisons; their fingerprints are instead
    listed under every value one bit away. Two fingerprints are within two bits
    exactly if they meet at such a value, where 65 can meet at most, and each
    is linked to the least there.
    """
    keyed = materialize(prints.select("fingerprint").distinct().mapInArrow(_keys, "key long, fingerprint long"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = materialize(keyed.join(shared, "key"))
    few = met.filter(F.col("n") <= CROWD)
    pairs = (
        few.alias("x")
        .join(few.alias("y"), F.expr("x.key = y.key and x.fingerprint < y.fingerprint"
                                     " and bit_count(x.fingerprint ^ y.fingerprint) <= 2"))
        .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    )
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {i})") for i in range(64)])
    crowded = (
        met.filter(F.col("n") > CROWD).select("fingerprint").distinct()
        .select("fingerprint", F.explode(flips).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
        .agg(F.collect_list("fingerprint").alias("around"))
        .filter(F.size("around") > 1)
        .select(F.explode("around").alias("a"), F.array_min("around").alias("b"))
        .filter("a <> b")
    )
    return pairs.unionByName(crowded).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The fingerprint of every document and the smallest id in its group (``component_id``).

    A group is everything that links of two differing bits or fewer connect.
    One row per input row. Null and empty texts have fingerprint zero and are
    linked like any other; a null id is never the smallest unless its group
    has no other; repeated rows fall into one group; other columns are not
    read; an empty table gives no rows. Copies are reduced to one
    fingerprint before anything is compared.
    """
    prints = materialize(fingerprints(docs, text, id_column))
    least = prints.groupBy("fingerprint").agg(F.min(id_column).alias("least"))
    roots = components(links(prints)).withColumnRenamed("node", "fingerprint")
    rooted = least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one row with the smallest id stays.

    A row without an id stays only if its group has no other. Rows are told
    apart by a digest of id and text, so rows with equal or missing ids are
    handled too; of rows that are the same in both, one stays.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        F.struct("*").alias("row"),
        body.alias("text"),
        F.col(id_column).alias("id"),
        F.md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.lit(":"), body)).alias("key"),
    )
    grouped = near_duplicates(keyed.select(F.struct(F.col("id").isNull().alias("missing"), "id", "key").alias("ids"), "text"), "text", "ids")
    stay = grouped.filter(F.col("ids") == F.col("component_id")).select(F.col("ids.key").alias("key")).distinct()
    first = Window.partitionBy("key").orderBy("key")
    return (
        keyed.select("row", "key").join(stay, "key")
        .withColumn("copy", F.row_number().over(first)).filter("copy = 1").select("row.*")
    )
