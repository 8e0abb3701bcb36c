"""Token counts of texts under a byte-pair vocabulary, without making token ids.

A word starts as one symbol per byte.  The adjacent pair with the lowest merge rank is joined
again and again, taken from a heap over a linked list of symbols.  The count is the number of
symbols at the start less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose counts a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 800_000


def count_merged(symbols: Iterable[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a merge rank any more."""
    symbols = list(symbols)
    after = [*range(1, len(symbols)), -1]
    before = [-1, *range(len(symbols) - 1)]
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    left = len(symbols)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue                            # one of the two was merged with another symbol
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        left -= 1
        if after[i] >= 0:
            before[after[i]] = i
        for start in (before[i], i):
            if start >= 0 and after[start] >= 0:
                new = symbols[start], symbols[after[start]]
                if new in ranks:
                    heapq.heappush(heap, (ranks[new], start, new))
    return left


def _byte_symbols() -> dict[int, str]:
    """The printable character by which the vocabulary writes each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from code point 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter(dict):
    """Counts tokens as a lower-casing word vocabulary does; maps words to their counts.

    ``definition`` is the tokenizer's JSON file as a dict: byte-pair merges with a suffix that
    marks word ends, a split pattern, and special tokens that count as one wherever they occur.
    """

    def __init__(self, definition: dict) -> None:
        super().__init__()
        model = definition["model"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.word_end = model["end_of_word_suffix"] or ""
        self.symbols = _byte_symbols()
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        special = [regex.escape(t["content"]) for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode("utf-8", "replace")]
        symbols[-1] += self.word_end
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = count_merged(symbols, self.ranks)
        return n

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            # Lower-casing goes letter by letter: a final capital sigma is no exception.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.__getitem__, self.words(part)))
        return total


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a tokenizer's JSON file that the driver can read; tasks get
    its content by broadcast.  Texts are counted whole.  A null text counts as empty and has
    no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(json.load(file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text))
    schema = rows.select("doc_id", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
