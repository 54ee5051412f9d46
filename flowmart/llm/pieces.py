"""SentencePiece BPE encoding by vectorised merge rounds.

A text is cut into words at places no vocabulary piece can span.  All words
that are new to a worker are merged together: their symbols lie in one flat
numpy array, each round finds the lowest-ranked pair of every word, merges its
occurrences from the left, and drops the words in which no pair is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import sentencepiece

SPACE = "▁"
#: Words remembered by a task; the memory is emptied when it is full.
REMEMBERED_WORDS = 1 << 18
#: Longer words are merged each time they occur instead of being remembered.
REMEMBERED_LENGTH = 48
#: Characters of one text, and of the new words of several texts, held at a time.
SLICE_CHARS = 1 << 18
NO_PAIR = np.iinfo(np.int64).max


class PairTable:
    """Ranks by pair key: a key lies in one of two hashed slots, so a lookup reads two places."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray, bits: int = 20):
        self.shift = np.uint64(64 - bits)
        self.levels = []
        seed = np.random.default_rng(0)
        for last in (False, True):
            while True:
                factor = seed.integers(1, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                slots, first = np.unique(keys.view(np.uint64) * factor >> self.shift, return_index=True)
                if len(first) == len(keys) or not last:
                    break
            held, rank = np.full(1 << bits, -1), np.full(1 << bits, NO_PAIR)
            held[slots], rank[slots] = keys[first], ranks[first]
            self.levels.append((factor, held, rank))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, ``NO_PAIR`` for unknown ones."""
        out = np.full(len(keys), NO_PAIR)
        for factor, held, rank in self.levels:
            slot = (keys.view(np.uint64) * factor >> self.shift).view(np.int64)
            np.minimum(out, np.where(held[slot] == keys, rank[slot], NO_PAIR), out=out)
        return out


class PieceCodec:
    """Encodes and decodes exactly as the sentencepiece library does with a BPE model.

    The model must be a BPE model with byte fallback, a leading space marker and
    no text normalisation; any other model raises ``ValueError``.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.size = size
        texts = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        byte_ids = {int(texts[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        probe = "  ﬁ Ａ\t\n a "
        if len(byte_ids) < 256 or library.decode(library.encode(probe)) != probe:
            raise ValueError("the model must be BPE with byte fallback and without normalisation")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self._piece_tables(texts, special, library)
        self._decoding_table(texts, byte_ids, library)
        self.words: dict[str, bytes] = {}

    def _piece_tables(self, texts: list[str], special: list[bool], library) -> None:
        ids = {t: i for i, t in enumerate(texts) if not special[i]}
        letters = {c for t in ids for c in t}
        # A symbol is a piece id, or the vocabulary size plus the code point of a character without a piece.
        self.symbol_of_char = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for c in letters & ids.keys():
            self.symbol_of_char[ord(c)] = ids[c]
        symbols = ids | {c: int(self.symbol_of_char[ord(c)]) for c in letters}
        order = {i: n for n, i in enumerate(sorted(ids.values(), key=lambda i: (-library.get_score(i), i)))}
        self.span = self.size + 0x110000
        pairs, delays = {}, np.zeros(self.size, bool)
        for text, i in ids.items():
            for cut in range(1, len(text)):
                left, right = symbols.get(text[:cut]), symbols.get(text[cut:])
                if left is not None and right is not None:
                    pairs[left * self.span + right] = order[i]
                    for part in (left, right):
                        if part < self.size and order[part] > order[i] and len(texts[part]) > 1:
                            delays[part] = True
        self.pairs = PairTable(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64))
        self.piece_of_rank = np.array(sorted(order, key=order.__getitem__), np.int64)
        # By rank: whether a pair of lower rank can appear beside the piece once it is merged.
        self.delays = delays[self.piece_of_rank]
        #: Characters side by side in some piece, as keys of their symbols; between any others nothing ever merges.
        self.neighbours = np.array(sorted({symbols[a] * self.span + symbols[b] for t in ids for a, b in zip(t, t[1:])}), np.int64)
        inner = {c for t in ids for a, c in zip(t, t[1:]) if c == SPACE and a != SPACE}
        if inner:
            raise ValueError("pieces that span a word's end are not supported")
        stop = "" if "\n" in letters else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{stop}]+|{SPACE}+" + (f"|{stop}" if stop else ""))

    def _decoding_table(self, texts: list[str], byte_ids: dict[int, int], library) -> None:
        self.piece_bytes = [b"" if library.is_control(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)]
        for b, i in byte_ids.items():
            self.piece_bytes[i] = bytes([b])
        self.piece_bytes[library.unk_id()] = " ⁇ ".encode()

    def merge(self, words: list[str]) -> list[bytes]:
        """The piece ids (int32 bytes) of each non-empty word, all words merged in common rounds.

        Words are first cut between characters that are side by side in no piece, so
        that the parts of a long one merge at the same time.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol_of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        beside = symbols[:-1] * self.span + symbols[1:]
        found = self.neighbours[np.minimum(np.searchsorted(self.neighbours, beside), len(self.neighbours) - 1)] == beside
        cut = np.r_[True, ~found | (word[1:] != word[:-1])]
        owner, word = np.cumsum(cut) - 1, word[cut]
        ended: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            ranks = np.full(len(symbols), NO_PAIR)
            same = np.flatnonzero(owner[:-1] == owner[1:])
            ranks[same] = self.pairs.rank(symbols[same] * self.span + symbols[same + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            least = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            merging = np.repeat(least != NO_PAIR, sizes)
            if not merging.all():
                ended.append((owner[~merging], symbols[~merging]))
                symbols, owner, ranks = symbols[merging], owner[merging], ranks[merging]
                least, sizes = least[least != NO_PAIR], sizes[least != NO_PAIR]
                if not len(symbols):
                    break
            taken = self._leftmost(np.flatnonzero(ranks == np.repeat(least, sizes)), symbols, owner, ranks)
            symbols[taken] = self.piece_of_rank[ranks[taken]]
            keep = np.ones(len(symbols), bool)
            keep[taken + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner, symbols = (np.concatenate(x) for x in zip(*ended))
        symbols = symbols[np.argsort(owner, kind="stable")]
        owner = word[np.sort(owner)]
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        raw, starts = symbols.astype(np.int32).tobytes(), [0, *ends[:-1]]
        out = [raw[4 * a : 4 * b] for a, b in zip(starts, ends)]
        for n in np.unique(owner[symbols >= self.size]).tolist():
            out[n] = self._with_bytes(symbols[starts[n] : ends[n]])
        return out

    def _leftmost(self, chosen: np.ndarray, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Which of the lowest-ranked pairs, given by position, merge in this round."""
        count = np.arange(len(chosen))
        # In a run such as "aaaa", pairs overlap: take every second one, counted from the run's start.
        run_start = np.r_[True, (chosen[1:] != chosen[:-1] + 1) | (owner[chosen[1:]] != owner[chosen[:-1]])]
        taken = chosen[(count - np.maximum.accumulate(np.where(run_start, count, 0))) % 2 == 0]
        rank = ranks[taken]
        if not self.delays[rank].any():
            return taken
        # A merge may make a pair of lower rank, which goes before the pair's later occurrences in that word.
        piece, word = self.piece_of_rank[rank], owner[taken]
        before, after = np.maximum(taken - 1, 0), np.minimum(taken + 2, len(symbols) - 1)
        joined = np.r_[False, taken[1:] == taken[:-1] + 2]
        left = self.pairs.rank(np.where(joined, piece, symbols[before]) * self.span + piece)
        lower = (left < rank) & (before < taken) & (owner[before] == word)
        lower |= (self.pairs.rank(piece * self.span + symbols[after]) < rank) & (after == taken + 2) & (owner[after] == word)
        earlier = np.cumsum(lower) - lower
        word_start = np.r_[True, word[1:] != word[:-1]]
        return taken[earlier == np.maximum.accumulate(np.where(word_start, earlier, 0))]

    def _with_bytes(self, symbols: np.ndarray) -> bytes:
        """Ids as int32 bytes; a character without a piece becomes the ids of its UTF-8 bytes."""
        out = []
        for s in symbols.tolist():
            out += [s] if s < self.size else self.byte_ids[list(chr(s - self.size).encode())].tolist()
        return np.array(out, np.int32).tobytes()

    def _slices(self, text: str) -> Iterator[str]:
        """Parts of a long text, cut only where a word begins."""
        start = 0
        while len(text) - start > SLICE_CHARS:
            cut = re.compile(f"(?<!{SPACE}){SPACE}").search(text, start + SLICE_CHARS)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not remembered, as bytes of int32."""
        new = list(words)
        out, start, chars = {}, 0, 0
        for i, w in enumerate(new, 1):
            chars += len(w)
            if chars >= SLICE_CHARS or i == len(new):
                out |= zip(new[start:i], self.merge(new[start:i]))
                start, chars = i, 0
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text; null counts as empty and gives none."""
        if not text:
            return np.empty(0, np.int32)
        parts = []
        for part in self._slices(SPACE + text.replace(" ", SPACE)):
            words = self.word.findall(part)
            fresh = self._learn({w for w in words if w not in self.words})
            if len(self.words) + len(fresh) > REMEMBERED_WORDS:
                fresh |= {w: self.words[w] for w in words if w in self.words}
                self.words.clear()
            if fresh:
                long = {w: x for w, x in fresh.items() if len(w) > REMEMBERED_LENGTH}
                self.words |= fresh
                parts.append(b"".join(map(self.words.__getitem__, words)))
                for w in long:
                    del self.words[w]
            else:
                parts.append(b"".join(map(self.words.__getitem__, words)))
        return np.frombuffer(b"".join(parts), np.int32)

    def learn_words(self, texts: list[str | None]) -> None:
        """Merge the new short words of many texts at once, before they are encoded one by one."""
        new: set[str] = set()
        chars = 0
        for text in texts:
            if text and len(text) <= SLICE_CHARS:
                new.update(self.word.findall(SPACE + text.replace(" ", SPACE)))
                chars += len(text)
            if chars > 4 * SLICE_CHARS:
                self._remember(new)
                new, chars = set(), 0
        self._remember(new)

    def _remember(self, words: set[str]) -> None:
        fresh = {w for w in words if w not in self.words and len(w) <= REMEMBERED_LENGTH}
        if len(self.words) + len(fresh) > REMEMBERED_WORDS:
            self.words.clear()
        self.words |= self._learn(fresh)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that are not valid UTF-8 become U+FFFD each."""
        raw = b"".join(map(self.piece_bytes.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "replace")
