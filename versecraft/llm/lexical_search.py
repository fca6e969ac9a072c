"""Exact ranked search for words, skipping most documents by block summaries.

Each word has a list of the documents that hold it, with what the word adds to their score
(before its own weight).  Documents with similar words lie next to each other in every
list, and all lists are cut at the same documents, so that a block is the part of a list
that falls on up to 64 similar documents.  Each block keeps the greatest value in it.  The
greatest values of a question's words, weighted and added up, are a bound that no document
of the block exceeds; only where that bound reaches the best scores found so far are the
documents scored.  So nothing is ever missed.

One row of the index holds the blocks of all words over the same documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versecraft.session import ship_package

TO_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
# ASCII letters and digits, and everything beyond ASCII.  The separators are listed one by one, as
# Java looks single characters up in a table but tries ranges one after another.
TERM = "[^" + "".join(f"\\x{b:02X}" for b, to in enumerate(TO_TERMS) if to == 32) + "]+"
BLOCK_DOCS = 64
BLOCKS_AT_ONCE = 64  # searched best first
QUESTIONS_AT_ONCE = 5000  # sent to every task; more are searched in turn
TOP = 20

INDEX = "doc_ids ARRAY<BIGINT>, terms ARRAY<STRING>, starts ARRAY<INT>, places ARRAY<INT>, worth ARRAY<INT>, most ARRAY<INT>"


@dataclass
class LexicalIndex:
    """``blocks``: per row the documents, the words, where each word's block starts in
    ``places`` (position of the document) and ``worth`` (what the word adds there), and the
    greatest worth of each block.  ``n_docs``: documents with a word.
    """

    blocks: DataFrame
    n_docs: int


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_docs: int = BLOCK_DOCS) -> LexicalIndex:
    """Index all texts; the blocks are kept in the shared checkpoint folder.

    Null texts and texts without a word, and documents without an id, aren't in the index
    (the latter still count in the number and mean length of documents).  Documents that share an id are found
    each by itself.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    n_terms = F.regexp_count("text", F.lit(TERM)).cast("bigint")
    n_docs, n_all = rows.select(n_terms.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                terms = terms_of(text.as_py())
                if terms:
                    found = Counter(terms)
                    out.append({
                        "likeness": _direction(found), "doc_id": doc_id, "n": len(terms),
                        "terms": b" ".join(found), "tf": np.fromiter(found.values(), np.int32, len(found)).tobytes(),
                    })
            yield pa.RecordBatch.from_pylist(out, COUNTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            waiting += batch.to_pylist()
            whole = len(waiting) // block_docs * block_docs
            for start in range(0, whole, block_docs):
                yield _block(waiting[start : start + block_docs], n_docs, n_all)
            waiting = waiting[whole:]
        if waiting:
            yield _block(waiting, n_docs, n_all)

    counted = rows.where("doc_id IS NOT NULL AND text IS NOT NULL").withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count, "likeness BIGINT, doc_id BIGINT, n BIGINT, terms BINARY, tf BINARY"
    )
    near = counted.repartitionByRange("likeness", "doc_id").sortWithinPartitions("likeness", "doc_id")
    return LexicalIndex(near.mapInArrow(cut, INDEX).checkpoint(), n_docs)


COUNTS = pa.schema([("likeness", pa.int64()), ("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.binary()), ("tf", pa.binary())])


def _direction(terms: Counter) -> int:
    """On which side of 32 random planes the set of words lies, as a number to sort by."""
    hashes = np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms))
    sides = np.unpackbits(hashes.view(np.uint8).reshape(-1, 4), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * sides > len(hashes)).tobytes())


def _block(docs: list[dict], n_docs: int, n_all: int) -> pa.RecordBatch:
    number: dict[bytes, int] = {}
    terms, tf, places = [], [], []
    for place, doc in enumerate(docs):
        own = doc["terms"].split()
        terms += [number.setdefault(t, len(number)) for t in own]
        tf.append(np.frombuffer(doc["tf"], np.int32).astype(np.int64))
        places.append(np.full(len(own), place, np.int32))
    length = np.array([100 - 25 + 25 * doc["n"] * n_docs // n_all for doc in docs], np.int64)
    terms, tf, places = np.array(terms), np.concatenate(tf), np.concatenate(places)
    worth = 1_000_000_000 * tf // (1000 * tf + 12 * length[places])
    order = np.argsort(terms, kind="stable")
    starts = np.searchsorted(terms[order], np.arange(len(number)))
    arrays = [
        np.array([doc["doc_id"] for doc in docs]), pa.array(list(number), pa.binary()).cast(pa.string()), starts.astype(np.int32),
        places[order], worth[order].astype(np.int32), np.maximum.reduceat(worth[order], starts).astype(np.int32),
    ]
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
    return pa.RecordBatch.from_arrays([one(a) for a in arrays], ["doc_ids", "terms", "starts", "places", "worth", "most"])


def search(index: LexicalIndex, questions: DataFrame, id_col: str = "item_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each question: item_id, rank, doc_id, score.

    A word's weight falls with the number of documents that hold it; a document gains less
    from each further occurrence, and less if it is long.  Only scores above 0 count;
    equal scores go by ascending doc_id.  Questions without a word find nothing; repeated
    questions are answered each, with the same ranks.
    """
    spark = questions.sparkSession
    asked = questions.select(F.col(id_col).alias("item_id"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
    kind = asked.schema["item_id"].dataType.simpleString()
    numbered = ((i, item, Counter(terms_of(bytes(text)))) for i, (item, text) in enumerate(asked.toLocalIterator()))
    found = [_search_some(index, some, top, kind) for some in batched(numbered, QUESTIONS_AT_ONCE)]
    if not found:
        return spark.createDataFrame([], f"item_id {kind}, rank INT, doc_id BIGINT, score BIGINT")
    return reduce(DataFrame.unionAll, found)


def _search_some(index: LexicalIndex, questions: tuple, top: int, kind: str) -> DataFrame:
    number = {term.decode(): i for i, term in enumerate(sorted({t for *_, terms in questions for t in terms}))}
    spark = index.blocks.sparkSession

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(len(number), np.int64)
        for batch in batches:
            for row in _rows(batch, number):
                docs[row.term] += row.ends - row.starts
        held = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(docs[held])], ["term", "docs"])

    holding = index.blocks.mapInArrow(hold, "term BIGINT, docs BIGINT").groupBy("term").agg(F.sum("docs")).collect()
    docs_with = dict(map(tuple, holding))
    weight = {i: math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n + 1))) for i, n in docs_with.items()}
    wanted = []
    for i, _, terms in questions:
        pairs = [(number[t.decode()], n * weight[number[t.decode()]]) for t, n in terms.items() if number[t.decode()] in weight]
        if pairs:
            wanted.append((i, *(np.array(c, np.int64) for c in zip(*pairs))))
    sent = spark.sparkContext.broadcast((number, wanted))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, wanted = sent.value
        best = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for i, *_ in wanted}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCKS_AT_ONCE):
                _search_blocks(list(_rows(batch.slice(start, BLOCKS_AT_ONCE), number)), len(number), wanted, best, top)
        for i, (scores, ids) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(ids)), pa.array(ids), pa.array(scores)], ["question", "doc_id", "score"])

    items = spark.createDataFrame([(i, item) for i, item, _ in questions], f"question BIGINT, item_id {kind}")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
    found = index.blocks.mapInArrow(answer, "question BIGINT, doc_id BIGINT, score BIGINT")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(items, "question").select("item_id", "rank", "doc_id", "score")


@dataclass
class _Row:
    """The blocks of one index row that belong to words asked for."""

    doc_ids: np.ndarray
    term: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    most: np.ndarray
    places: np.ndarray
    worth: np.ndarray


def _rows(batch: pa.RecordBatch, number: dict[str, int]) -> Iterator[_Row]:
    for r in range(batch.num_rows):
        column = lambda name: batch.column(name)[r].values
        term = np.array([number.get(t, -1) for t in column("terms").to_pylist()])
        asked = np.flatnonzero(term >= 0)
        starts, worth = column("starts").to_numpy(), column("worth").to_numpy()
        ends = np.append(starts[1:], len(worth))
        yield _Row(
            column("doc_ids").to_numpy(), term[asked], starts[asked], ends[asked], column("most").to_numpy()[asked],
            column("places").to_numpy(), worth,
        )


def _search_blocks(rows: list[_Row], n_terms: int, wanted: list, best: dict, top: int) -> None:
    """Improve each question's best documents, taking the most promising blocks first."""
    most = np.zeros((len(rows), n_terms), np.int64)
    at = np.full((len(rows), n_terms), -1, np.int32)
    for r, row in enumerate(rows):
        most[r, row.term] = row.most
        at[r, row.term] = np.arange(len(row.term))
    for i, terms, weights in wanted:
        bounds = most[:, terms] @ weights
        scores, ids = best[i]
        for r in np.argsort(-bounds):
            if bounds[r] == 0 or len(ids) == top and bounds[r] < scores[-1]:
                break
            row = rows[r]
            gained = np.zeros(len(row.doc_ids), np.int64)
            for block, weight in zip(at[r, terms], weights):
                if block >= 0:
                    part = slice(row.starts[block], row.ends[block])
                    gained[row.places[part]] += weight * row.worth[part]
            good = np.flatnonzero(gained >= (scores[-1] if len(ids) == top else 1))
            if len(good):
                scores, ids = np.append(scores, gained[good]), np.append(ids, row.doc_ids[good])
                order = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[order], ids[order]
        best[i] = scores, ids
