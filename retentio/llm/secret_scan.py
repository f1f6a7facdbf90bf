"""Secrets in text, told apart by who owns them.

A scan finds candidates by form.  Their hashes are then counted over the whole corpus by document and
by owner: a value that many owners carry is a copied example (documentation, tutorials, test data),
one that stays with a few owners looks like a live credential.  Values leave the scan only as hashes.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.portable import pickle_by_value
from retentio.llm.common import staged

KINDS = ("assign", "access", "hex", "opaque")      # in the order in which spans at one place are listed
NAMED = KINDS[:3]                                  # kinds that are reported whoever owns them
COPIED_OWNERS = 3                                  # from so many owners on, a value is a copied example
MASK = "[secret]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")

# Letters that often follow each letter in words of European languages; random keys have many other pairs.
FOLLOWING = """a:bcdfghiklmnprstuvwyz b:abeilorsuy c:acehiklortuy d:adegiorsuy e:abcdefghiklmnpqrstuvwxyz f:aefilortu
g:aeghilnorstu h:aeilmnortuy i:abcdefgklmnoprstvz j:aeou k:aeilnostuy l:abcdefiklmopstuvy m:abeimnopsuy
n:acdefgiknostuvyz o:abcdefghiklmnoprstuvwxy p:aefhiloprstuy q:u r:abcdefgiklmnoprstuvwyz s:acehiklmnopqstuwy
t:acehilmorstuwyz u:abcdefgilmnprstxyz v:aeioru w:aehinorsu x:aceipt y:aeilmnopst z:aeiotuwz"""
WORD_PAIRS = frozenset(group[0] + x for group in FOLLOWING.split() for x in group[2:])

SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("rank", T.IntegerType()),
                     T.StructField("end", T.LongType()), T.StructField("value_start", T.LongType()),
                     T.StructField("value", T.StringType())])


def looks_random(run: str) -> bool:
    """Whether an eighth or more of the neighbours in ``run`` are pairs that words and names seldom have.

    These are a letter beside a digit and letters that rarely follow each other.  Random keys have about
    half of their neighbours so, in hexadecimal, base 32, 36, 62 or 64 and at any length from 24 on.
    """
    odd = 0
    for a, b in zip(run, run[1:]):
        if a.isalpha() and b.isalpha():
            odd += (a + b).lower() not in WORD_PAIRS and not (a.islower() and b.isupper())   # not a new word's start
        else:
            odd += a.isalnum() and b.isalnum() and a.isdigit() != b.isdigit()
    return 8 * odd >= len(run) and len(set(run)) >= 8


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, rank of the kind, end, start of the value) of every candidate, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    longest = max(map(len, text.split()), default=0)
    if longest >= 32:
        found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    if longest >= 24:
        # An unnamed run of letters and digits, as keys are, that no other kind has taken.
        for m in OPAQUE.finditer(text):
            if looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, _, e, _ in found):
                found.append((m.start(), 3, m.end(), m.start()))
    return sorted(found)


def scan(docs: DataFrame, owner: str) -> DataFrame:
    """Candidates of every row, with a row number that ties them together once the table is stored."""
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("owner", T.StringType()), T.StructField("text_key", T.LongType()),
                           T.StructField("found", T.ArrayType(SPAN))])

    def run(batches):
        found_type = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()),
                                         ("value_start", pa.int64()), ("value", pa.string())]))
        for batch in batches:
            rows = []
            for text in batch.column(4).to_pylist():
                text = text or ""
                rows.append([{"start": s, "rank": k, "end": e, "value_start": v,
                              "value": blake2b(text[v:e].encode(), digest_size=16).hexdigest()}
                             for s, k, e, v in candidates(text)])
            yield pa.record_batch([*batch.columns[:4], pa.array(rows, found_type)], names=schema.names)

    text = F.col("text").cast("string")
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.col(owner).cast("string").alias("owner"), F.xxhash64(text).alias("text_key"),
                       text.alias("text")).mapInArrow(run, schema)


def find_secrets(docs: DataFrame, owner: str = "source", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """Candidate secrets of every document, with how widely each value is copied.

    One row per row of ``docs``: ``doc_id``, ``text_key`` (hash of the text) and ``findings``, an array
    by place of (start, rank, end, value_start, kind, n_docs, n_owners, copied).  Offsets count code
    points, ends are exclusive.  A value carried by ``copied_owners`` or more owners is ``copied``;
    rows without an owner count as one owner.  Null and empty texts have no findings; other columns
    are ignored; an empty table gives an empty result.
    """
    found = staged(scan(docs, owner), "secret-candidates")
    single = found.where(F.size("found") > 0).select("row", "owner", F.explode("found").alias("s"))
    spread = staged(single.groupBy(F.col("s.value").alias("value"), "owner").agg(F.countDistinct("row").alias("n"))
                    .groupBy("value").agg(F.sum("n").alias("n_docs"), F.count(F.lit(1)).alias("n_owners")),
                    "secret-owners")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("s.rank") + 1)
    judged = single.select("row", "s", F.col("s.value").alias("value")).join(spread, "value") \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            "s.start", "s.rank", "s.end", "s.value_start", kind.alias("kind"), "n_docs", "n_owners",
            (F.col("n_owners") >= copied_owners).alias("copied")))).alias("findings"))
    none = found.where(F.size("found") == 0).select("doc_id", "text_key", F.array().cast(
        judged.schema["findings"].dataType).alias("findings"))
    return found.where(F.size("found") > 0).select("row", "doc_id", "text_key").join(judged, "row") \
        .select("doc_id", "text_key", "findings").unionByName(none)


def mask_secrets(docs: DataFrame, owner: str = "source", copied_owners: int = COPIED_OWNERS) -> DataFrame:
    """``docs`` with every live-looking secret value in ``text`` replaced by a mask; all rows stay.

    Values that many owners carry are examples and stay as they are.  Columns keep their names and order.
    """
    live = find_secrets(docs, owner, copied_owners) \
        .withColumn("findings", F.filter("findings", lambda s: ~s["copied"])).where(F.size("findings") > 0) \
        .groupBy("doc_id", "text_key").agg(F.first("findings").alias("findings"))
    live = staged(live.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "findings"), "live-secrets")
    live = live.withColumnRenamed("findings", "_live")
    text = docs["text"].cast("string")
    # Pieces of text before each value; a value that begins inside an earlier one goes with it, to its own end.
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    cut = F.aggregate(live["_live"], start, lambda acc, s: F.when(
        s["value_start"] < acc["at"],
        F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(F.struct(
        F.concat(acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), (s["value_start"] - acc["at"]).cast("int")),
                 F.lit(MASK)).alias("done"), s["end"].alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))
    joined = docs.join(live, docs["doc_id"].eqNullSafe(live["_id"]) & (F.xxhash64(text) == live["_key"]), "left")
    return joined.select(*[F.when(live["_live"].isNull(), docs[c]).otherwise(cut).alias(c) if c == "text" else docs[c]
                           for c in docs.columns])


pickle_by_value(__name__)
