"""Packing of tokenised documents into training sequences of several lengths.

Documents are cut into full windows of the longest context size, and what is
left of each is routed to the smallest tier that holds it.  Windows are packed
from the longest tier down: the longest rest opens a window of its tier, and
its gap is filled with the longest rests of shorter tiers that fit, the last of
them cut to size.  Windows of equal size are then dealt into steps of equal
tokens and similar attention cost.

Every task packs the documents it reads, a bounded number of tokens at a time,
so nothing is shuffled.  The few tokens that remain of such a batch are cut
into power-of-two sequences, so none is padded.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
#: What a task packs at once.
BATCH_TOKENS, BATCH_DOCUMENTS = 4_000_000, 20_000
#: Words whose ids a worker remembers, and the longest of them.
KNOWN_WORDS, WORD_CHARS = 1_000_000, 64
#: Bytes of texts that are tokenised in one call, but for the text that passes them.
CALL_BYTES = 8_000_000
#: Words that are tokenised at once.
CALL_WORDS = 10_000

#: (document's number, first token, tokens)
Piece = tuple[int, int, int]


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Pieces of documents of these ``lengths`` in windows whose totals are all tiers or other powers of two."""
    longest = tiers[-1]
    windows = [[(d, at, longest)] for d, n in enumerate(lengths) for at in range(0, n - longest + 1, longest)]
    rests = sorted((n % longest, d, n - n % longest) for d, n in enumerate(lengths) if n % longest)
    while rests:
        n, document, start = rests.pop()
        window, gap = [(document, start, n)], next(t for t in tiers if t >= n) - n
        while gap and rests:
            fits = bisect_right(rests, gap, key=lambda r: r[0])
            n, document, start = rests.pop(max(fits - 1, 0))
            taken = min(n, gap)
            window.append((document, start, taken))
            gap -= taken
            if taken < n:
                insort(rests, (n - taken, document, start + taken))
        windows += [window] if not gap else powers_of_two(window)
    return windows


def powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """The pieces cut into windows whose sizes are the powers of two that add up to their total."""
    total = sum(n for _, _, n in window)
    pieces, out = window[::-1], []
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        part: list[Piece] = []
        while size:
            document, start, n = pieces.pop()
            taken = min(n, size)
            part.append((document, start, taken))
            size -= taken
            if taken < n:
                pieces.append((document, start + taken, n - taken))
        out.append(part)
    return out


def steps(windows: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each window: those of equal size share steps of ``step_tokens``, dealt back and forth by cost."""
    out, first = [0] * len(windows), 0
    by_size: dict[int, list[tuple[int, int]]] = {}
    for i, window in enumerate(windows):
        by_size.setdefault(sum(n for _, _, n in window), []).append((sum(n * n for _, _, n in window), i))
    for size, own in sorted(by_size.items()):
        many = -(-len(own) * size // step_tokens)
        for rank, (_, i) in enumerate(sorted(own, reverse=True)):
            turn, at = divmod(rank, many)
            out[i] = first + (at if turn % 2 == 0 else many - 1 - at)
        first += many
    return out


class WordTokenizer:
    """Token ids of texts by a lower-casing tokenizer that never joins words across spaces or line breaks.

    Each distinct word of many texts is tokenised once and then looked up,
    and the ids of short words that came up more than once are remembered,
    which saves most of the tokenizer's work.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        split = _words(texts)
        coded, text_ends = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        del split
        pa.default_memory_pool().release_unused()
        words, own = coded.dictionary.to_pylist(), self.known
        new = [i for i, w in enumerate(words) if w not in own]
        if len(own) + len(new) > KNOWN_WORDS:
            own.clear()
            new = range(len(words))
        for at in range(0, len(new), CALL_WORDS):
            part = [words[i] for i in new[at:at + CALL_WORDS]]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = [4 * n for n in accumulate(map(len, ids))]
            own.update((w, joined[a:b]) for w, a, b in zip(part, [0, *ends], ends))

        found = [own[w] for w in words]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        by_word = pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<u4")).take(coded.indices)
        uses = np.bincount(coded.indices.to_numpy(), minlength=len(words))
        for i in new:
            if uses[i] == 1 or len(words[i]) > WORD_CHARS:
                del own[words[i]]
        ends = by_word.offsets.to_numpy()[text_ends]
        return np.split(by_word.flatten().to_numpy(), ends[1:-1])


#: A letter or digit and the punctuation after it are never in one token.
_BEFORE_MARK = r"([A-Za-z0-9\x{DF}-\x{F6}\x{F8}-\x{FF}])([!-/:-@\[-`{-~])"
#: Names of special tokens, which are told apart by case, and marks that may compose with a small letter only.
_AS_IT_IS = r"<\||[\x{300}-\x{36F}]"


def _words(texts: pa.Array) -> pa.LargeListArray:
    """Parts of texts that can be tokenised by themselves, in lower case where that is what the tokenizer does itself."""
    texts = texts.cast(pa.large_string())
    parted = pc.ascii_lower(pc.replace_substring_regex(texts, _BEFORE_MARK, r"\1 \2"))  # ascii_lower garbles slices
    parted = pc.if_else(pc.match_substring_regex(texts, _AS_IT_IS), texts, parted)
    return pc.split_pattern(pc.replace_substring(parted, "\n", " "), " ").cast(pa.large_list(pa.large_string()))


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: ``id_col``, start (the document's tokens before the piece),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, offset (in the sequence), sequence_tokens, step_id.
    A document's tokens are its text's, followed by ``end_id``; an empty or
    NULL text has that one only.  Each token is in exactly one piece.  Rows
    with NULL or repeated ids are packed like any other.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(tokenizer_path)
        task = TaskContext.get().partitionId() << 40
        sequence = step = task

        def tokenized(texts: pa.Array) -> Iterator[np.ndarray]:
            call = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CALL_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(call)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    yield from tokenize(texts[a:b])

        def packed(ids: list, tokens: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence, step
            windows = pack([len(t) for t in tokens])
            own, out = steps(windows), []
            for window, at in zip(windows, own):
                offset, size = 0, sum(n for _, _, n in window)
                for d, start, n in window:
                    crc = zlib.crc32(tokens[d][start:start + n].astype("<u4").tobytes())
                    out.append((ids[d], start, n, crc, len(tokens[d]), sequence, offset, size, step + at))
                    offset += n
                sequence += 1
            step += max(own) + 1
            columns = [list(c) for c in zip(*out)]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:]]], names)

        ids: list = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            id_type = batch.column(0).type
            for doc, own in zip(batch.column(0).to_pylist(), tokenized(batch.column(1))):
                ids.append(doc)
                tokens.append(np.append(own, np.uint32(end_id)))
                held += len(tokens[-1])
                if held >= BATCH_TOKENS or len(ids) >= BATCH_DOCUMENTS:
                    yield packed(ids, tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens)
        # The worker goes on to other tasks, and shouldn't hold this one's memory then.
        del tokenize, ids, tokens
        pa.default_memory_pool().release_unused()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, " + ", ".join(f"`{n}` bigint" for n in names[1:])).withColumnRenamed("id", id_col)
