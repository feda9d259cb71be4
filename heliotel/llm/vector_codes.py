"""Short codes for vectors: each of four parts becomes the number of its nearest codebook entry.

Codebooks are trained by Lloyd's rounds over all vectors, in whole numbers, so that the result does not
depend on how rows are spread. Parts live with the owner of their entry: rows are partitioned by position,
entry and a salt, which splits entries that many parts share. An owner sums up its resident parts, the new
entries go to every task, and only parts whose nearest entry changed move to another owner.

Vectors that are null or empty, hold a null or non-finite component or differ in length from the first one
get no code. Of equally near entries the first counts. Repeated rows get equal codes. With fewer vectors
than entries, each vector begins as an entry. A length that four does not divide is an error.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotel.session import shared_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Parts of one entry that one owner holds, about.
OWNER_ROWS = 50_000
#: Components beyond this count as this large, which keeps squared distances within 64 bits.
LARGEST = 1 << 18


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of scaled components, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    return np.floor(values.clip(-LARGEST, LARGEST) * SCALE).astype(np.int32)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each of ``parts``, the first of equals, and the squared distance."""
    most = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    span = parts.shape[1] * (2 * int(most)) ** 2
    if span >= 1 << 53:  # too large for exact floating-point sums
        found = np.stack([((parts - entry.astype(np.int64)) ** 2).sum(1) for entry in entries])
        return found.argmin(0), found.min(0)
    kind = np.float32 if span < 1 << 24 else np.float64
    parts, entries = parts.astype(kind), entries.astype(kind)
    found = (entries ** 2).sum(1) - 2 * (parts @ entries.T)
    at = found.argmin(1)
    return at, (found[np.arange(len(at)), at] + (parts ** 2).sum(1)).astype(np.int64)


def _unpacked(parts: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), np.int32).reshape(-1, width)


def _members(vectors: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """One row for each part of each vector, with its nearest entry."""
    width = books.shape[2]

    def split(batches):
        for batch in batches:
            rows = whole_numbers(batch.column(1), PARTS * width)
            for k in range(PARTS):
                part = np.ascontiguousarray(rows[:, k * width:(k + 1) * width])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), k, np.int32)), pa.array(nearest(part, books[k])[0].astype(np.int32)), batch.column(0),
                     pa.array([one.tobytes() for one in part], pa.binary())], ["position", "entry", "salt", "part"])

    salt = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(salts)).cast("int")
    return vectors.select(salt.alias("salt"), "vector").mapInArrow(split, "position int, entry int, salt int, part binary")


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of its resident parts, rounded down; one without parts stays."""
    _, entries, width = books.shape

    def owned(batches):
        total, n = np.zeros((PARTS * entries, width), np.int64), np.zeros(PARTS * entries, np.int64)
        for batch in batches:
            slot = batch.column(0).to_numpy().astype(np.int64) * entries + batch.column(1).to_numpy()
            order = np.argsort(slot, kind="stable")
            held, first = np.unique(slot[order], return_index=True)
            if len(held):
                total[held] += np.add.reduceat(_unpacked(batch.column(2), width)[order], first, 0, np.int64)
                n += np.bincount(slot, minlength=len(n))
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held]), pa.array(list(total[held]), pa.list_(pa.int64()))], ["slot", "n", "total"])

    sums = members.select("position", "entry", "part").mapInArrow(owned, "slot long, n long, total array<long>")
    sums = sums.groupBy("slot").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))
    books = books.reshape(-1, width).copy()
    for slot, n, total in sums.collect():  # one row for each entry
        books[slot] = np.array(total) // n
    return books.reshape(PARTS, entries, width)


def train(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``vectors`` (vec_id, vector), which all have one length."""
    spark = vectors.sparkSession
    first = vectors.orderBy("vec_id", "vector").limit(ENTRIES).toPandas()
    width = len(first["vector"][0]) // PARTS
    start = whole_numbers(pa.array(list(first["vector"])), PARTS * width)
    books = start.reshape(-1, PARTS, width).transpose(1, 0, 2).astype(np.int64)

    owner = ["position", "entry", "salt"]
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = _members(vectors, books, -(-vectors.count() // OWNER_ROWS)).repartition(n_tasks, *owner).persist(StorageLevel.DISK_ONLY)
    members = held
    for k in range(rounds):
        books = _updated(members, books)
        if k == rounds - 1:
            break
        now = members.withColumn("now", _nearest_entry(books)("position", "part")).persist(StorageLevel.DISK_ONLY)
        moved = now.where("now != entry").select("position", F.col("now").alias("entry"), "salt", "part").repartition(n_tasks, *owner)
        members = now.where("now = entry").select(*owner, "part").union(moved)
        now.count()
        held.unpersist()
        held = now
    held.unpersist()
    return books


def _nearest_entry(books: np.ndarray):
    @F.arrow_udf("int")
    def of_parts(position: pa.Array, part: pa.Array) -> pa.Array:
        position, parts = position.to_numpy(), _unpacked(part, books.shape[2])
        out = np.zeros(len(parts), np.int32)
        for k in np.unique(position):
            out[position == k] = nearest(parts[position == k], books[k])[0]
        return pa.array(out)

    return of_parts


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``coded`` to ``vectors``: code (two hexadecimal digits for each part) and error (squared distance)."""
    width = books.shape[2]

    @F.arrow_udf("code string, error long")
    def code(vector: pa.Array) -> pa.Array:
        rows = whole_numbers(vector, PARTS * width)
        at, error = zip(*[nearest(rows[:, k * width:(k + 1) * width], books[k]) for k in range(PARTS)])
        digits = np.stack(at, 1).astype(np.uint8).tobytes().hex()
        return pa.StructArray.from_arrays([pa.array([digits[k:k + 2 * PARTS] for k in range(0, len(digits), 2 * PARTS)], pa.string()), pa.array(np.sum(error, 0))], ["code", "error"])

    return vectors.withColumn("coded", code("vector"))


def code_report(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id, code, error, label_error (errors of all vectors with the same label) and codebooks_sha256 for each usable vector."""
    shared_dir(embeddings.sparkSession)
    usable = embeddings.select("vec_id", "label", F.col(vector).alias("vector")).where(
        "size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('Infinity'))")
    first = usable.orderBy("vec_id", "vector").select(F.size("vector")).first()
    if first is None:
        return usable.selectExpr("vec_id", "'' code", "0L error", "0L label_error", "'' codebooks_sha256")
    if first[0] % PARTS:
        raise ValueError(f"vectors of {first[0]} components cannot be cut into {PARTS} equal parts")
    usable = usable.where(F.size("vector") == first[0])
    books = train(usable.select("vec_id", "vector"))
    coded = encode(usable, books).select("vec_id", "label", "coded.*").checkpoint()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
