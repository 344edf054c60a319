"""Exact token counts of byte-level byte-pair vocabularies, without producing token ids.

A word's bytes form a linked list of symbols, and its adjacent pairs wait in a
heap by merge rank. The lowest pair is merged until none is left. Each merge
takes away one symbol, so the count is the number of bytes minus the merges.
"""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscreen.llm.hashing import row_slices

#: How byte-level vocabularies cut a text into words before merging.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 400_000
CACHED_LENGTH = 48


def byte_alphabet() -> dict[str, str]:
    """The printable characters that stand for the 256 bytes in vocabulary files.

    Printable Latin-1 characters stand for themselves, all others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary, the counts of recent words."""

    def __init__(self, tokenizer: dict):
        super().__init__()
        before, model = tokenizer.get("pre_tokenizer") or {}, tokenizer["model"]
        added = tokenizer.get("added_tokens") or []
        if (before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or tokenizer.get("normalizer") or model["type"] != "BPE"
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level byte-pair vocabularies are supported")
        to_byte = str.maketrans(byte_alphabet())
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a.translate(to_byte), b.translate(to_byte)): i
                      for i, (a, b) in enumerate(pairs)}
        self.words = regex.compile(WORD)
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, word: str) -> int:
        count = self.merged(word.encode())
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged(self, word: bytes) -> int:
        """The number of tokens of one word: its bytes minus the merges."""
        symbols: list[str | None] = list(word.decode("latin-1"))
        ranks, n = self.ranks, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, at, pair = heapq.heappop(heap)
            right = after[at]
            if symbols[at] != pair[0] or right >= n or symbols[right] != pair[1]:
                continue
            symbols[at], symbols[right] = pair[0] + pair[1], None
            merges += 1
            after[at] = following = after[right]
            if following < n:
                before[following] = at
                new = (symbols[at], symbols[following])
                if new in ranks:
                    heapq.heappush(heap, (ranks[new], at, new))
            left = before[at]
            if left >= 0:
                new = (symbols[left], symbols[at])
                if new in ranks:
                    heapq.heappush(heap, (ranks[new], left, new))
        return n - merges

    def count(self, text: str) -> int:
        """Tokens of a text. An added token's string counts as one token."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count_plain, parts))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        if len(text) > 1 << 20:
            return sum(self[m.group()] for m in self.words.finditer(text))
        return sum(map(self.__getitem__, self.words.findall(text)))


def _count_rows(tokenizer):
    def run(batches):
        counter = TokenCounter(json.loads(tokenizer.value))
        for batch in batches:
            for first, count in row_slices(batch.column("text"), 1 << 20):
                part = batch.slice(first, count)
                counts = [counter.count(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                    ["id", "n_bytes", "n_tokens"])
    return run


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of each whole text: ``(id, n_bytes, n_tokens, over_limit)``.

    ``tokenizer_file`` is a local JSON vocabulary; the driver reads it and sends
    it to the tasks. No begin or end tokens are counted. Null and empty texts
    have none. Repeated rows each get a row. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
                             .alias("n_bytes"))
    kind = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(_count_rows(tokenizer), f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column).withColumn("over_limit", F.col("n_tokens") > limit))
