"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

1. Split items into overlapping passages and documents into overlapping windows. Both are TF-IDF
   vectors over terms that ignore case and punctuation, with IDF computed from all documents.
2. Fit the latent space with a randomised SVD of the benchmark passages and all document windows.
   The windows are first reduced by a random projection, which takes one pass over the corpus.
3. Project every window into that space and retrieve candidates by cosine similarity. An excerpt
   or a loose copy can have any similarity, so the same scan looks up the passages' words, n-grams
   and answers, and adds every window that could pass verification.
4. Verify each candidate. It matches if its longest common subsequence (LCS) with the passage
   reaches a threshold, which is lower when the item's answer is nearby, or if they share an
   n-gram too long to occur by chance.

The benchmark is processed in blocks of bounded size. Each block's index is broadcast and the corpus
is read twice per block, so no text is shuffled, however often an item was copied.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    iter_chunks,
    flatten_binary,
    ranges,
    splitmix64,
)
from tillhouse.llm.corpus import stored, texts
from tillhouse.llm.latent import (
    NO_TERM,
    count_sketch,
    inverse_document_frequencies,
    tfidf_norms,
    padded,
    right_singular_vectors,
    term_ids,
)
from tillhouse.llm.words import Terms

_STRIDE = 16
_PASSAGE_WORDS = 4 * _STRIDE
_WINDOWS_AT_ONCE = 512
_CLOSING_WORDS = 5
_MIN_COMMON_WORDS = 8
# Number of rows on either side of a window that can hold common words, or part of the answer.
_WORD_REACH = _PASSAGE_WORDS // _STRIDE
_ANSWER_REACH = _WORD_REACH + 1
_MATCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "common_share": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


class SearchConfig(NamedTuple):
    """Search settings and match thresholds. Shares are fractions of a passage's word count."""

    rank: int = 128
    min_cosine: float = 0.3
    min_common_share: float = 0.7
    min_common_share_with_answer: float = 0.45
    min_unbroken_words: int = 13
    min_item_words: int = 5
    # For the SVD, all windows are projected onto this many rows. It should be well above the rank.
    sketch_rows: int = 1024
    block_passages: int = 512


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, cosine, common_share, has_answer)`` per document-item match.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. If there is no
    answer, the passage's last words are used instead. Items with a null id, or too short to be
    conclusive (under ``min_item_words``), are ignored. Items with identical texts each match;
    duplicate rows match once. A null or empty document matches nothing.

    Documents are deduplicated by ``doc_id``, keeping the greatest text. Rows with a null id and
    extra columns of any name are ignored. Empty input returns no rows.
    """
    docs = texts(docs)
    passages = stored(_build_passages(benchmark, search).distinct())
    n_blocks = -(-passages.count() // search.block_passages)
    idf = inverse_document_frequencies(docs)

    matches = docs.sparkSession.createDataFrame(_MATCHES.empty_table())
    for block_id in range(n_blocks):
        block = passages.where(
            F.pmod(F.xxhash64("item_id", "words"), n_blocks) == block_id
        )
        if not block.isEmpty():
            matches = matches.union(
                _find_matches(docs, build_index(block, docs, idf, search), search)
            )
    aggregates = (F.max(name).alias(name) for name in _MATCHES.names[2:])
    return stored(matches.groupBy("doc_id", "item_id").agg(*aggregates))


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, common_share)`` for every document.

    The last two columns describe the match with the highest ``common_share``, with ties broken by
    the smallest ``item_id``. They are null if the document has no match in ``leaks``.
    """
    best_match = F.min(
        F.struct((-F.col("common_share")).alias("negated"), "item_id")
    ).alias("best")
    per_doc = leaks.groupBy("doc_id").agg(F.count("*").alias("n_items"), best_match)
    return (
        texts(docs)
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            (-F.col("best.negated")).alias("common_share"),
        )
    )


def build_index(
    passages: DataFrame, docs: DataFrame, idf: np.ndarray, search: SearchConfig
) -> dict:
    """Build the search index for one block of passages. The block size bounds the index size.

    Terms absent from the block add nothing to a cosine with it, so they get no latent vector.
    """
    table = passages.toArrow().sort_by(
        [("item_id", "ascending"), ("words", "ascending")]
    )
    block_terms = _passage_terms(table)
    vocabulary = np.union1d(block_terms, [NO_TERM])
    column_of = np.full(NO_TERM + 1, len(vocabulary) - 1, np.int32)
    column_of[vocabulary] = np.arange(len(vocabulary))
    # Give the corpus the same total weight as the block, split equally among documents of any length.
    doc_weight = len(table) / max(docs.count(), 1)

    def vectorize(
        terms: np.ndarray, weights: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        scales = np.sqrt(weights) / np.maximum(tfidf_norms(terms, idf), 1e-9)
        return column_of[terms], idf[terms] * scales.astype(np.float32)[:, None]

    def vectorize_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.arange(len(batch) + 1) * _PASSAGE_WORDS
            arrays = [
                to_binary_array(array.ravel(), offsets)
                for array in vectorize(_passage_terms(batch), 1)
            ]
            yield pa.record_batch(arrays, names=["columns", "values"])

    def vectorize_windows(
        rows: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = Windows(rows["text"])
        counts = np.bincount(windows.owners)
        seeds = splitmix64(rows["doc_id"].to_numpy().astype(np.uint64))[windows.owners]
        hashes = splitmix64(
            seeds + ranges(np.ones_like(counts), counts).astype(np.uint64)
        )
        return hashes, *vectorize(windows.terms(), doc_weight / counts[windows.owners])

    sketch = count_sketch(docs, vectorize_windows, search.sketch_rows, len(vocabulary))
    matrix = passages.mapInArrow(
        vectorize_passages, "columns binary, values binary"
    ).union(sketch)
    matrix = stored(matrix.repartition(search.sketch_rows // 256 + 1))
    term_vectors = right_singular_vectors(matrix, len(vocabulary), search.rank)
    term_vectors *= idf[vocabulary, None]

    # Rank truncation shrinks a vector's norm. Rescale so that an exact copy still has cosine 1.
    norms = tfidf_norms(block_terms, idf)
    latent = _project_to_latent(column_of[block_terms], term_vectors)
    norm_correction = norms / np.maximum((latent**2).sum(axis=1), 1e-9)
    return {
        "passages": table,
        "idf": idf,
        "column_of": column_of,
        "term_vectors": term_vectors,
        "directions": np.ascontiguousarray(latent.T * norm_correction),
        "lengths": norms,
        **_build_prefilter_index(table, column_of, idf, search),
    }


class Windows:
    """Sliding windows over texts, stored as rows of ``_STRIDE`` terms.

    Window ``i`` spans row ``first_rows[i]`` and the next row.
    """

    def __init__(self, column: pa.Array):
        terms = Terms(column)
        self.hashes = terms.hashes()
        self.bounds = terms.bounds
        n_rows = np.maximum(-(-terms.counts // _STRIDE), 2)
        self.rows = padded(term_ids(self.hashes), terms.counts, n_rows * _STRIDE)
        self.rows = self.rows.reshape(-1, _STRIDE)
        self.owners = np.repeat(np.arange(len(column)), n_rows - 1)
        self._text_starts = lengths_to_offsets(n_rows)[:-1]
        self.first_rows = ranges(self._text_starts, n_rows - 1)

    def terms(self, windows: slice = slice(None)) -> np.ndarray:
        first_rows = self.first_rows[windows]
        return np.hstack([self.rows[first_rows], self.rows[first_rows + 1]])

    def surroundings(self, window: int, radius: int) -> np.ndarray:
        """Return the term hashes of a window and of up to ``radius`` words on either side."""
        doc_idx = self.owners[window]
        start = (self.first_rows[window] - self._text_starts[doc_idx]) * _STRIDE
        doc_hashes = self.hashes[self.bounds[doc_idx] : self.bounds[doc_idx + 1]]
        return doc_hashes[max(start - radius, 0) : start + 2 * _STRIDE + radius]


def find_candidates(
    windows: Windows, index: dict, min_cosine: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(window, passage, cosine)`` for pairs whose latent cosine exceeds ``min_cosine``.

    A low-norm passage cannot reach that even when a high-norm window contains it, so the threshold
    is lower for such pairs. Pairs that pass the lexical prefilter are candidates at any cosine.
    """
    for start in range(0, len(windows.owners), _WINDOWS_AT_ONCE):
        batch = slice(start, start + _WINDOWS_AT_ONCE)
        first_rows = windows.first_rows[batch]
        columns = index["column_of"][windows.rows[first_rows[0] : first_rows[-1] + 2]]
        row_vectors = _project_to_latent(columns, index["term_vectors"])
        dot_products = (row_vectors[:-1] + row_vectors[1:])[
            first_rows - first_rows[0]
        ] @ index["directions"]
        norms = tfidf_norms(windows.terms(batch), index["idf"])
        thresholds = np.minimum.outer(
            min_cosine * norms, 1.5 * min_cosine * index["lengths"]
        )
        is_candidate = (dot_products > thresholds) | _prefilter_pairs(
            windows.rows, first_rows, index
        )
        is_candidate[norms == 0] = False
        for window, passage in zip(
            *np.divmod(np.flatnonzero(is_candidate), thresholds.shape[1])
        ):
            cosine = float(dot_products[window, passage] / norms[window])
            yield start + window, passage, max(min(cosine, 1.0), -1.0)


def lcs_length(passage: list[int], text: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel dynamic program."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(passage):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(passage)) - 1
    for word_mask in filter(None, map(position_masks.get, text)):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(passage) - unmatched.bit_count()


def _project_to_latent(columns: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Return the latent vector of each row of terms."""
    latent = np.zeros((len(columns), term_vectors.shape[1]), np.float32)
    for terms in columns.T:
        latent += term_vectors.take(terms, axis=0)
    return latent


def _build_prefilter_index(
    passages: pa.Table, column_of: np.ndarray, idf: np.ndarray, search: SearchConfig
) -> dict:
    """Build the lookup tables used by ``_prefilter_pairs``.

    For each term and passage, ``places`` is a bitmask of the term's positions, and ``rarer`` flags
    the terms that remain after dropping the passage's ``granted`` most frequent words.
    """
    words, answers = (
        [
            term_ids(np.frombuffer(packed, np.uint64))
            for packed in passages[name].to_pylist()
        ]
        for name in ("words", "answer")
    )
    shares = search.min_common_share, search.min_common_share_with_answer
    min_common = np.array(
        [[_min_common_words(len(terms), share) for terms in words] for share in shares],
        "i2",
    )
    position_masks = np.zeros((column_of[NO_TERM] + 1, len(words)), np.uint64)
    n_frequent = min_common[0] * 2 // 3
    is_rare = np.zeros(position_masks.shape, np.uint8)
    for passage_idx, terms in enumerate(words):
        np.add.at(
            position_masks[:, passage_idx],
            column_of[terms],
            1 << np.arange(len(terms), dtype=np.uint64),
        )
        is_rare[
            column_of[terms[np.argsort(idf[terms])[n_frequent[passage_idx] :]]],
            passage_idx,
        ] = 1
    return {
        "places": position_masks,
        "rarer": is_rare,
        "granted": n_frequent,
        "needed": min_common,
        "runs": _build_phrase_index(words, [search.min_unbroken_words] * len(words)),
        "answers": _build_phrase_index(
            answers, [min(len(answer), _CLOSING_WORDS) for answer in answers]
        ),
    }


def _build_phrase_index(
    passages: list[np.ndarray], lengths: list[int]
) -> dict[int, tuple[dict, np.ndarray]]:
    """Build an inverted index (n-gram hash to passages) and a bitmap filter per n-gram length."""
    phrase_index: dict[int, tuple[dict, np.ndarray]] = {}
    for passage_idx, (terms, length) in enumerate(zip(passages, lengths)):
        if 0 < length <= len(terms):
            postings, bitmap = phrase_index.setdefault(
                length, ({}, np.zeros(NO_TERM, bool))
            )
            hashes = _hash_unordered_ngrams(terms, length)
            bitmap[term_ids(hashes)] = True
            for key in set(hashes.tolist()):
                postings.setdefault(key, []).append(passage_idx)
    return phrase_index


def _hash_unordered_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    """Return an order-independent hash of each n-gram of ``length`` terms."""
    prefix_sums = np.append(np.uint64(0), splitmix64(terms.astype(np.uint64)).cumsum())
    return prefix_sums[length:] - prefix_sums[:-length]


def _has_nearby_phrase(
    phrase_index: dict, rows: np.ndarray, n_passages: int, radius: int
) -> np.ndarray:
    """Flag pairs where one of the passage's phrases starts within ``radius`` rows of the window.

    The result is indexed by the window's first row and the passage.
    """
    has_phrase = np.zeros((len(rows), n_passages), bool)
    for length, (postings, bitmap) in phrase_index.items():
        hashes = _hash_unordered_ngrams(rows, length)
        starts = np.flatnonzero(bitmap[term_ids(hashes)])
        for row, key in zip((starts // _STRIDE).tolist(), hashes[starts].tolist()):
            if key in postings:
                has_phrase[
                    max(row - radius - 1, 0) : row + radius + 1, postings[key]
                ] = True
    return has_phrase


def _prefilter_pairs(
    rows: np.ndarray, first_rows: np.ndarray, index: dict
) -> np.ndarray:
    """Flag the window-passage pairs ``_verify_candidate`` could accept, with no false negatives.

    A pair needs one of the passage's n-grams near the window, or enough of its words in any order.
    Words from neighbouring texts and hash collisions can only add false positives.
    """
    start_row = max(first_rows[0] - _ANSWER_REACH, 0)
    rows, first_rows = (
        rows[start_row : first_rows[-1] + 2 + _ANSWER_REACH],
        first_rows - start_row,
    )
    min_without_answer, min_with_answer = index["needed"]
    has_answer = _has_nearby_phrase(
        index["answers"], rows, len(min_without_answer), _ANSWER_REACH
    )
    min_common = min_without_answer - has_answer * np.maximum(
        min_without_answer - min_with_answer, 0
    )
    padding = ((_WORD_REACH, _WORD_REACH + 1), (0, 0))
    offsets = range(2 * _WORD_REACH + 2)
    columns = index["column_of"][np.pad(rows, padding, constant_values=NO_TERM)]

    # Counting rare terms gives a cheap upper bound, leaving few pairs that need a distinct count.
    rare_counts = sum(index["rarer"].take(terms, axis=0) for terms in columns.T)
    upper_bound = (
        sum(rare_counts[offset : offset + len(rows)] for offset in offsets)
        + index["granted"]
    )
    row, passage = np.divmod(
        np.flatnonzero(upper_bound >= min_common), len(min_without_answer)
    )
    matched_positions = np.zeros(len(row), np.uint64)
    for offset in offsets:
        matched_positions |= np.bitwise_or.reduce(
            index["places"][columns[row + offset].T, passage]
        )

    is_candidate = _has_nearby_phrase(
        index["runs"], rows, len(min_without_answer), _WORD_REACH
    )
    is_candidate[row, passage] |= (
        np.bitwise_count(matched_positions) >= min_common[row, passage]
    )
    return is_candidate[first_rows]


def _min_common_words(size: int, share: float) -> int:
    """Return the number of common words required to match a passage of ``size`` words."""
    return max(math.ceil(share * size - 1e-9), min(size, _MIN_COMMON_WORDS))


def _split_overlapping(words: np.ndarray, run: int) -> list[np.ndarray]:
    """Split an item into the fewest evenly sized passages that cover every ``run``-word n-gram."""
    overlap = min(max(run, 1), _PASSAGE_WORDS) - 1
    starts = np.arange(max(len(words) - overlap, 1))
    parts = np.array_split(starts, -(-len(starts) // (_PASSAGE_WORDS - overlap)))
    return [words[part[0] : part[-1] + 1 + overlap] for part in parts]


def _build_passages(benchmark: DataFrame, search: SearchConfig) -> DataFrame:
    """Return ``(item_id, words, answer)`` as term hashes, splitting long items evenly."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string")
    )

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(batches):
            questions, answers = (
                np.split(terms.hashes(), terms.bounds[1:-1])
                for terms in map(Terms, rows.columns[1:])
            )
            passages = [
                {
                    "item_id": item_id,
                    "words": words.tobytes(),
                    "answer": (
                        answer if len(answer) else words[-_CLOSING_WORDS:]
                    ).tobytes(),
                }
                for item_id, question, answer in zip(
                    rows[0].to_pylist(), questions, answers
                )
                if item_id is not None
                and len(question) >= max(search.min_item_words, 1)
                for words in _split_overlapping(question, search.min_unbroken_words)
            ]
            if passages:
                yield pa.RecordBatch.from_pylist(passages)

    return items.mapInArrow(split_items, "item_id long, words binary, answer binary")


def _passage_terms(passages: pa.Table | pa.RecordBatch) -> np.ndarray:
    hashes, offsets = flatten_binary(passages["words"], np.uint64)
    padded_lengths = np.full(len(passages), _PASSAGE_WORDS)
    return padded(term_ids(hashes), np.diff(offsets), padded_lengths).reshape(
        -1, _PASSAGE_WORDS
    )


def _find_matches(docs: DataFrame, index: dict, search: SearchConfig) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = broadcast_index.value["passages"].to_pylist()
        for rows in iter_chunks(batches):
            windows = Windows(rows["text"])
            doc_ids = rows["doc_id"].to_pylist()
            matches = []
            for window, passage_idx, cosine in find_candidates(
                windows, broadcast_index.value, search.min_cosine
            ):
                if metrics := _verify_candidate(
                    windows, window, passages[passage_idx], search
                ):
                    match_key = (
                        doc_ids[windows.owners[window]],
                        passages[passage_idx]["item_id"],
                    )
                    matches.append(
                        dict(zip(_MATCHES.names, (*match_key, cosine, *metrics)))
                    )
            yield pa.RecordBatch.from_pylist(matches, _MATCHES)

    try:
        return stored(docs.mapInArrow(scan_partition, from_arrow_schema(_MATCHES)))
    finally:
        broadcast_index.unpersist()


def _verify_candidate(
    windows: Windows, window: int, passage: dict, search: SearchConfig
) -> tuple[float, bool] | None:
    """Return ``(common_share, has_answer)`` if the candidate matches, otherwise ``None``.

    The common words must lie within twice the passage's length, because a long enough span
    contains frequent words in any order.
    """
    words = np.frombuffer(passage["words"], np.uint64).tolist()
    size = len(words)
    has_answer = passage["answer"] in (
        windows.surroundings(
            window, _PASSAGE_WORDS + len(passage["answer"]) // 8
        ).tobytes()
    )
    min_share = (
        search.min_common_share_with_answer if has_answer else search.min_common_share
    )
    min_common = _min_common_words(size, min_share)
    context = windows.surroundings(window, size)
    ngram_size = search.min_unbroken_words
    context_words = context.tolist()
    context_bytes = context.tobytes()
    if lcs_length(words, context_words) < min(min_common, ngram_size):
        return None
    if any(
        passage["words"][8 * i : 8 * (i + ngram_size)] in context_bytes
        for i in range(size - ngram_size + 1)
    ):
        min_common = ngram_size
    starts = range(0, max(len(context_words) - size, 1), max(size // 2, 1))
    n_common = max(
        lcs_length(words, context_words[start : start + 2 * size]) for start in starts
    )
    return (n_common / size, has_answer) if n_common >= min_common else None
