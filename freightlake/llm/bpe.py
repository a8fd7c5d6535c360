"""Byte-level BPE encoding and decoding by merge replay.

Encoding does not walk through the texts token by token. Each task gathers the distinct pieces
that the split pattern finds in its documents and replays the vocabulary's merges over all of them
at once: an inverted index leads from a merge to the places where its two tokens stand side by
side, the merges of a piece are taken in rank order, and each one looks again only at the
neighbours of what it joined. Pieces of ordinary length take their merges in step with each other,
as array operations. Documents are then put together from their pieces. Nothing is shuffled.

Defined cases: a null text is an empty one and has no tokens; texts of any length are encoded
whole; repeated rows get a row each; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from freightlake.llm.words import text_groups

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as Unicode defines it; Python's classes also count the separators 0x1C to 0x1F.
_SPACE = r"\t-\r \x85\xa0  -     　"
_ANY = regex.compile(PATTERN.replace(r"[^\s", f"[^{_SPACE}").replace(r"(?!\S)", f"(?![^{_SPACE}])").replace(r"\s", f"[{_SPACE}]"))
# The same for texts of Latin-1 characters only, over their bytes.
_L, _N, _S = rb"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", rb"0-9\xb2\xb3\xb9\xbc-\xbe", rb"\t-\r \x85\xa0"
_LATIN = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d| ?[%b]+| ?[%b]+| ?[^%b%b%b]+|[%b]+(?![^%b])|[%b]+" % (_L, _N, _S, _L, _N, _S, _S, _S))

CACHED_PIECES = 400_000
LONG_PIECE = 200
NONE = np.iinfo(np.int64).max
SCHEMA = "doc_id long, n_tokens long, ids string, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Merges of a rank table: two neighbouring tokens join if their bytes together are a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.span = max(self.tokens) + 1
        self.merges = {
            ranks[token[:i]] * self.span + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(self.merges), dtype=np.int64)
        self.joined = np.array([self.merges[p] for p in self.pairs.tolist()], dtype=np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of every piece, each encoded on its own."""
        long = [k for k, piece in enumerate(pieces) if len(piece) > LONG_PIECE]
        out = self._in_step([b"" if len(piece) > LONG_PIECE else piece for piece in pieces])
        for k, ids in zip(long, self._by_rank([pieces[k] for k in long]), strict=True):
            out[k] = ids
        return out

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.span + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], NONE)

    def _in_step(self, pieces: list[bytes]) -> list[list[int]]:
        """In each step every piece takes the first of its merges of lowest rank."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        token = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        merge = np.full(len(token), NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        merge[inside] = self._merge_of(token[inside], token[inside + 1])
        tokens, owners = [], []
        while len(token):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(merge, starts), np.diff(np.r_[starts, len(token)]))
            ended = lowest == NONE
            tokens.append(token[ended])
            owners.append(owner[ended])
            token, owner, merge, lowest = token[~ended], owner[~ended], merge[~ended], lowest[~ended]
            hit = np.flatnonzero(merge == lowest)
            hit = hit[np.r_[True, owner[hit][1:] != owner[hit][:-1]][:len(hit)]]
            token[hit] = merge[hit]
            left = np.ones(len(token), dtype=bool)
            left[hit + 1] = False
            token, owner, merge = token[left], owner[left], merge[left]
            hit -= np.arange(len(hit))
            for i in (hit, hit[hit > 0] - 1):
                j = np.minimum(i + 1, len(token) - 1)
                touched = (owner[i] == owner[j]) & (i != j)
                merge[i] = np.where(touched, self._merge_of(token[i], token[j]), NONE)
        owned = np.concatenate([*owners, np.empty(0, np.int64)])
        ids = np.concatenate([*tokens, np.empty(0, np.int64)])[np.argsort(owned, kind="stable")].tolist()
        ends = np.cumsum(np.bincount(owned, minlength=len(pieces))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _by_rank(self, pieces: list[bytes]) -> list[list[int]]:
        """All places of the merge of lowest rank at a time, whatever the length of the pieces."""
        merges, span = self.merges, self.span
        token = [self.ranks[bytes([b])] for piece in pieces for b in piece]
        owner = [k for k, piece in enumerate(pieces) for _ in piece]
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        begins, at = [], 0
        for piece in pieces:
            begins.append(at)
            if piece:
                before[at] = -1
                at += len(piece)
                after[at - 1] = -1

        places: defaultdict[int, list[int]] = defaultdict(list)
        for i, j in enumerate(after):
            if j >= 0 and (rank := merges.get(token[i] * span + token[j])) is not None:
                places[rank].append(i)
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            waiting: set[int] = set()  # pieces in which a merge of lower rank has come up meanwhile
            for i in sorted(places.pop(rank, ())):
                j = after[i]
                if token[i] < 0 or j < 0 or merges.get(token[i] * span + token[j]) != rank:
                    continue
                if waiting and owner[i] in waiting:
                    if rank not in places:
                        heapq.heappush(queue, rank)
                    places[rank].append(i)
                    continue
                token[i], token[j] = rank, -1
                after[i] = k = after[j]
                if k >= 0:
                    before[k] = i
                for left in (before[i], i):
                    right = after[left] if left >= 0 else -1
                    if right >= 0 and (found := merges.get(token[left] * span + token[right])) is not None:
                        if found not in places:
                            heapq.heappush(queue, found)
                        places[found].append(left)
                        if found < rank:
                            waiting.add(owner[i])
        out = []
        for piece, i in zip(pieces, begins, strict=True):
            ids = []
            while piece and i >= 0:
                ids.append(token[i])
                i = after[i]
            out.append(ids)
        return out


class Encoder:
    """Encodes texts through a table of pieces, which holds the printed ids and decoded bytes of each."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes | str, tuple[bytes, bytes]] = {}
        self.printed = {rank: b"%d" % rank for rank in vocabulary.tokens}

    def _learn(self, pieces: set[bytes | str]) -> None:
        new = list(pieces.difference(self.known))
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known.clear()
            new = list(pieces)
        raw = [(p.decode("latin-1") if isinstance(p, bytes) else p).encode("utf-8") for p in new]
        for piece, ids in zip(new, self.vocabulary.encode_pieces(raw), strict=True):
            self.known[piece] = b" ".join([self.printed[i] for i in ids]), self.vocabulary.decode(ids)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids as decimal numbers joined by spaces, and the bytes decoded from them, for each text."""
        split = []
        for text in texts:
            try:
                split.append(_LATIN.findall((text or "").encode("latin-1")))
            except UnicodeEncodeError:
                split.append(_ANY.findall(text))
        self._learn(set().union(*split))
        for pieces in split:
            found = list(map(self.known.__getitem__, pieces))
            yield b" ".join([ids for ids, _ in found]), b"".join([text for _, text in found])


_ENCODERS: dict[str, Encoder] = {}


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens, ids (decimal, joined by one space) and decoded (bytes) of every document.

    ``ranks`` is the vocabulary, of a fixed size; it is broadcast.
    """
    table = documents.sparkSession.sparkContext.broadcast(ranks)
    name = hashlib.sha256(b"".join(b"%d %b\n" % (rank, token) for token, rank in ranks.items())).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:  # kept for the next task of this worker
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(Vocabulary(table.value))
        for batch in batches:
            for part in text_groups(batch, "text", 4 << 20):
                done = list(_ENCODERS[name].encode(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([ids.count(b" ") + 1 if ids else 0 for ids, _ in done], pa.int64()),
                    pa.array([ids.decode() for ids, _ in done], pa.string()),
                    pa.array([text for _, text in done], pa.binary()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
