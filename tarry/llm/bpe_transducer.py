"""Streaming byte-level BPE encoder and decoder, with memory use independent of input length."""

import codecs
import json
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers

_NEVER = 1 << 29
_GAP = -1
_PIECES_AT_ONCE = 1 << 16
_MAX_REMEMBERED = 150_000
_MAX_REMEMBERED_CHARS = 32
_LAST_BMP = 0xFFFF
# Unicode has no letters, numbers or spaces beyond its fourth plane.
_LAST_CLASSIFIED = 0x3FFFF
_ASTRAL = re.compile(f"[{chr(_LAST_BMP + 1)}-{chr(sys.maxunicode)}]")

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to
# code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNESCAPE = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), start=0x100))


def _build_pretokenizer_pattern(max_code_point: int) -> re.Pattern:
    """Build the standard regex matching words, contractions, numbers, symbols and whitespace.

    The character classes come from the tokenizers library, because Python may use a different
    Unicode version and would then split some texts differently.
    """
    code_points = range(max_code_point + 1)
    all_chars = "".join(
        "\0" if 0xD800 <= cp < 0xE000 else chr(cp) for cp in code_points
    )

    def get_char_ranges(char_class: str) -> str:
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(f"{char_class}+"), "removed", True
        )
        return "".join(
            f"{run[0]}-{run[-1]}" for run, _ in splitter.pre_tokenize_str(all_chars)
        )

    letter = get_char_ranges(r"\p{L}")
    number = get_char_ranges(r"\p{N}")
    space = get_char_ranges(r"\s")
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return how many bytes must follow a token to guarantee that further input can't change it.

    More input changes a token only by merging it with a changed right neighbour, or by removing
    such a neighbour. Changes therefore propagate left along a chain of merges of increasing rank
    (Berglund and van der Merwe, 2023). `max_distance[token]` is how far from the end of the known
    input a changed `token` can start, given the merges processed so far.
    """
    max_distance: dict[bytes, int] = defaultdict(int)
    for left, right in merges:
        if left + right in max_distance or any(
            len(p) > 1 and p not in max_distance for p in (left, right)
        ):
            raise ValueError("every token must be made by one merge, before it is used")
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], len(left) + max_distance[right]
        )
    return max(max_distance.values(), default=0)


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[str, int],
    ) -> None:
        self.added = dict(added_tokens)
        self.lookahead = compute_lookahead_bytes(merges)
        id_to_token = {token_id: token for token, token_id in ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        # Size the window so that its first token is always stable, regardless of token length.
        self.window = self.lookahead + max(map(len, ids))
        self._byte_ids = [ids[bytes([byte])] for byte in range(0x100)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = array("q", (ids[left + right] for left, right in merges))
        self._pair_index = pd.Index(
            [left << 32 | right for left, right in self._ranks], np.int64
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(model.get, ("dropout", "ignore_merges")),
            *map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")),
            *(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            ),
        )
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        def to_bytes(token: str) -> bytes:
            return token.translate(_UNESCAPE).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def merge(self, window: bytes) -> list[int]:
        """Tokenize a window by repeatedly merging the lowest-rank pair, leftmost first."""
        ids = [self._byte_ids[byte] for byte in window]
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NEVER) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NEVER:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = self._products[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), _NEVER)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), _NEVER)
        return ids

    def merge_each(self, windows: Sequence[bytes]) -> list[bytes]:
        """Run a vectorized `merge` over many windows and return the packed ids of each.

        The windows are concatenated into one array, each followed by a separator that never
        merges. Each iteration applies at most one merge per window.
        """

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            indices = self._pair_index.get_indexer(left << 32 | right)
            return np.where(indices < 0, _NEVER, indices)

        lengths = np.fromiter(map(len, windows), np.int64)
        ids = np.take(self._byte_ids, np.frombuffer(b"".join(windows), np.uint8))
        ids = np.insert(ids, np.cumsum(lengths), _GAP)
        starts = np.cumsum(lengths + 1) - lengths - 1
        ranks = get_ranks(ids, np.roll(ids, -1))
        rank_to_id = np.asarray(self._products)
        while (ranks != _NEVER).any():
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 != _NEVER
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[pos] = merged_ids = rank_to_id[ranks[pos]]
            ranks[pos - 1], ranks[pos] = get_ranks(ids[pos - 1], merged_ids), get_ranks(
                merged_ids, ids[pos + 2]
            )
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            starts -= np.cumsum(can_merge) - can_merge
        packed_ids = ids.astype(np.int32).tobytes()
        bounds = pairwise([*(4 * starts).tolist(), len(packed_ids)])
        return [packed_ids[start : end - 4] for start, end in bounds]

    def settle(self, data: bytes, is_complete: bool) -> tuple[bytes, bytes]:
        """Tokenize a piece with a sliding window; return packed stable ids and unconsumed bytes.

        A token is stable once `lookahead` bytes follow it, or when `is_complete` is true.
        """
        stable_ids, start = array("i"), 0
        while (end := start + self.window) < len(data):
            for token_id in self.merge(data[start:end]):
                if start + len(self.tokens[token_id]) + self.lookahead > end:
                    break
                stable_ids.append(token_id)
                start += len(self.tokens[token_id])
        if is_complete:
            stable_ids.extend(self.merge(data[start:]))
            return stable_ids.tobytes(), b""
        return stable_ids.tobytes(), data[start:]


class _PieceIdCache(dict):
    """Bounded cache of packed token ids for complete pieces. Only short pieces are cached.

    A cache miss on a short piece returns an empty buffer that the next `fill` populates, because
    merging pieces in a batch is much cheaper than merging them individually.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._vocabulary = vocabulary
        self._unfilled: list[str] = []

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > _MAX_REMEMBERED_CHARS:
            return self._vocabulary.settle(piece.encode(), is_complete=True)[0]
        self._unfilled.append(piece)
        self[piece] = buffer = bytearray()
        return buffer

    def fill(self) -> None:
        if not self._unfilled:
            return
        packed_ids = self._vocabulary.merge_each(
            [piece.encode() for piece in self._unfilled]
        )
        for piece, ids in zip(self._unfilled, packed_ids, strict=True):
            self[piece].extend(ids)
            self[piece] = ids
        self._unfilled.clear()
        # Evict the newest entries first, since frequent pieces tend to be cached early.
        for _ in range(len(self) - _MAX_REMEMBERED):
            self.popitem()


class Encoder:
    """Streaming BPE encoder that emits each token id once it is stable."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._piece_ids = _PieceIdCache(vocabulary)
        # BMP-only character classes compile to bitmaps, which match several times faster.
        self._narrow = _build_pretokenizer_pattern(_LAST_BMP)
        self._wide = _build_pretokenizer_pattern(_LAST_CLASSIFIED)
        added_tokens = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._longest_added = max(map(len, added_tokens), default=0)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield token ids, packed as 32-bit integers, for a text split into arbitrary `chunks`.

        Only a few characters and one window of an incomplete piece are buffered between chunks.
        """
        return (ids for _, ids in self.encode_many([chunks], pieces_at_once=1))

    def encode_many(
        self, texts: Iterable[Iterable[str]], pieces_at_once: int = _PIECES_AT_ONCE
    ) -> Iterator[tuple[int, bytes]]:
        """Encode texts in order, yielding (text index, packed ids) pairs.

        Stable pieces are buffered until `pieces_at_once` of them can be merged in one batch.
        """
        pending: list[tuple[int, list[bytes]]] = []
        pending_count = 0

        def flush() -> list[tuple[int, bytes]]:
            self._piece_ids.fill()
            return [(text_index, b"".join(buffers)) for text_index, buffers in pending]

        for text_index, chunks in enumerate(texts):
            for buffers in self._stable_ids(chunks):
                pending.append((text_index, buffers))
                pending_count += len(buffers) + 1
                if pending_count >= pieces_at_once:
                    yield from flush()
                    pending, pending_count = [], 0
        yield from flush()

    def _stable_ids(self, chunks: Iterable[str]) -> Iterator[list[bytes]]:
        """Incrementally yield buffers for the token ids that further input can't change."""
        encode_piece = self._vocabulary.settle
        pending_text = ""
        pending_bytes = b""
        for text, terminator in self._between_added_tokens(chunks):
            text, buffers = pending_text + text, []
            pieces = (self._wide if _ASTRAL.search(text) else self._narrow).findall(
                text
            )
            prefix, pending_text = (
                _pop_incomplete_pieces(pieces) if terminator is None else ("", "")
            )
            if pending_bytes and pieces:
                ids, pending_bytes = encode_piece(
                    pending_bytes + pieces.pop(0).encode(), is_complete=True
                )
                buffers.append(ids)
            buffers.extend(map(self._piece_ids.__getitem__, pieces))
            if prefix:
                ids, pending_bytes = encode_piece(
                    pending_bytes + prefix.encode(), is_complete=False
                )
                buffers.append(ids)
            if terminator:
                buffers.append(terminator)
            yield buffers

    def _between_added_tokens(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the input on added tokens, yielding (text, terminator) pairs.

        The terminator is the added token's packed id, None if the text continues, or empty bytes
        at the end of the input.
        """
        text = ""
        for chunk in chunks:
            text += chunk
            start = 0
            safe_end = len(text) - self._longest_added
            for match in self._added.finditer(text):
                if match.start() > safe_end:
                    break
                token_id = array("i", [self._vocabulary.added[match[0]]])
                yield text[start : match.start()], token_id.tobytes()
                start = match.end()
            if safe_end > start:
                yield text[start:safe_end], None
            text = text[max(start, safe_end) :]
        yield text, b""


def _pop_incomplete_pieces(pieces: list[str]) -> tuple[str, str]:
    """Pop trailing pieces that more input could change; return their stable prefix and remainder.

    The last two characters of a long run are enough to match its continuation as the same class.
    """
    last_piece = pieces.pop()
    if len(last_piece) > 4:
        return last_piece[:-2], last_piece[-2:]
    may_be_contraction = pieces and pieces[-1] == "'"
    return "", pieces.pop() + last_piece if may_be_contraction else last_piece


class Decoder:
    """Streaming BPE decoder that buffers only the bytes of one incomplete character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = pa.array(vocabulary.tokens, pa.binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield text for `chunks` of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
            yield utf8_decoder.decode(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.decode(b"", final=True)
