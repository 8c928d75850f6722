"""SentencePiece encoding and decoding with vectorised merge rounds.

The words of a batch lie in flat numpy arrays of symbols. Each round looks up
the best-ranked pair of every word at once, merges its leftmost occurrences,
compacts the arrays and drops finished words, until no pair is left. The
results equal those of the sentencepiece library for byte-pair models with
byte fallback and no text normalisation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# No piece of the supported models has a space after another character or holds
# a line end, so no merge crosses these cuts.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
NO_RANK = np.iinfo(np.int64).max
# Words kept per task with their ids and text.
CACHE_WORDS = 400_000


class PieceModel:
    """The pieces of a byte-pair model, their ranks, and every pair that merges into one of them."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" Ａ  x ") != f"{SPACE}{SPACE}Ａ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("the model normalises text, which is not supported")
        size = library.get_piece_size()
        self.bos, self.eos = library.bos_id(), library.eos_id()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (
            library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces that span words, which are not supported")
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        # Higher scores merge first; equal scores share a rank.
        scores = np.array([library.get_score(i) for i in plain])
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.size = size
        self.lengths = np.array([len(p) for p in self.pieces])
        pairs = []
        for i, rank in zip(plain, ranks, strict=True):
            p = self.pieces[i]
            for cut in range(1, len(p)):
                left, right = self.symbol(p[:cut]), self.symbol(p[cut:])
                if left is not None and right is not None:
                    pairs.append((left * 2 ** 32 + right, rank, i))
        pairs.sort()
        self.keys, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))

    def symbol(self, piece: str) -> int | None:
        """A piece's id; a character that is no piece gets its code point after the ids."""
        return self.ids.get(piece, self.size + ord(piece) if len(piece) == 1 else None)

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; NO_RANK where it does not merge."""
        key = left * 2 ** 32 + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK), self.merged[at]


def merge_words(words: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The final symbols of all words (none empty) in one array, and each word's number of symbols."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    known, place = np.unique(chars, return_inverse=True)
    symbols = np.array([model.symbol(chr(c)) for c in known], dtype=np.int64)[place]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done, owner = [symbols[:0]], [word[:0]]
    rank = np.full(len(symbols), NO_RANK)
    same = word[:-1] == word[1:]
    rank[:-1][same] = model.pair(symbols[:-1], symbols[1:])[0][same]
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lengths = np.diff(np.r_[starts, len(word)])
        best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
        over = best == NO_RANK
        if over.any():
            done.append(symbols[over])
            owner.append(word[over])
            symbols, word, rank, best = (x[~over] for x in (symbols, word, rank, best))
            if not len(symbols):
                break
        at = leftmost(np.flatnonzero(rank == best), symbols, word, model)
        symbols[at] = model.pair(symbols[at], symbols[at + 1])[1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        place = np.cumsum(keep)[at] - 1
        symbols, word, rank = symbols[keep], word[keep], rank[keep]
        # Only pairs that touch a merged symbol have a new rank.
        new = np.r_[place, place[place > 0] - 1]
        right = np.minimum(new + 1, len(symbols) - 1)
        rank[new] = np.where((right > new) & (word[new] == word[right]),
                             model.pair(symbols[new], symbols[right])[0], NO_RANK)
    owners = np.concatenate(owner)
    return np.concatenate(done)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


def leftmost(at: np.ndarray, symbols: np.ndarray, word: np.ndarray, model: PieceModel) -> np.ndarray:
    """Of the best pairs at ``at``, those that merge in this round.

    Every word's leftmost occurrence merges. Later ones merge with it while
    no merge before them makes a pair that would come first: merging one by
    one would then do the same.
    """
    first = np.r_[True, word[at[1:]] != word[at[:-1]]]
    if first.all():
        return at
    # Of overlapping occurrences (a a a), every second one is left.
    run = np.r_[True, at[1:] != at[:-1] + 1] | first
    start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
    at = at[(np.arange(len(at)) - start) % 2 == 0]
    first = np.r_[True, word[at[1:]] != word[at[:-1]]]
    rank, merged = model.pair(symbols[at], symbols[at + 1])
    before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
    touching = np.r_[False, at[1:] == at[:-1] + 2] & ~first
    left = np.where(touching, np.r_[0, merged[:-1]], symbols[before])
    better = (word[before] == word[at]) & (before < at) & (model.pair(left, merged)[0] <= rank)
    better |= (word[after] == word[at]) & (after > at + 1) & (model.pair(merged, symbols[after])[0] <= rank)
    stops = np.cumsum(better) - better
    group = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    return at[stops == stops[group]]


class Codec:
    """Encodes texts and, if wanted, decodes their ids, keeping the results of recent words."""

    def __init__(self, model: PieceModel, decode: bool = True) -> None:
        self.model, self.decode = model, decode
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet."""
        if len(self.ids) > CACHE_WORDS:
            self.ids, self.texts = {}, {}
        new = list(words.difference(self.ids))
        symbols, counts = merge_words(new, self.model)
        ends = np.cumsum(counts)
        unknown = symbols >= self.model.size
        odd = set(np.searchsorted(ends, np.flatnonzero(unknown), side="right").tolist())
        ids = np.where(unknown, 0, symbols)
        # All words are written into one run of bytes and one text, then cut.
        raw = ids.astype("<u4").tobytes()
        cuts = [0, *ends.tolist()]
        self.ids.update(zip(new, [raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])], strict=True))
        if self.decode:
            text = "".join(map(self.model.pieces.__getitem__, ids.tolist())).replace(SPACE, " ")
            chars = np.cumsum(self.model.lengths[ids])
            cuts_text = [0, *(chars[ends - 1].tolist() if new else [])]
            self.texts.update(zip(new, [text[a:b] for a, b in zip(cuts_text, cuts_text[1:])], strict=True))
        for i in odd:
            self.ids[new[i]], self.texts[new[i]] = self.spelt(symbols[cuts[i]:cuts[i + 1]])

    def spelt(self, symbols: np.ndarray) -> tuple[bytes, str]:
        """Ids and text of a word that holds characters without a piece: they become bytes."""
        ids: list[int] = []
        for s in symbols.tolist():
            ids += [s] if s < self.model.size else [self.model.byte_ids[b] for b in chr(s - self.model.size).encode()]
        return np.array(ids, "<u4").tobytes(), self.surface(ids)

    def surface(self, ids: list[int]) -> str:
        """The text of ids, with its leading space; runs of byte pieces are read as UTF-8."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.model.byte_of:
                raw.append(self.model.byte_of[i])
                continue
            out.append(raw.decode(errors="replace"))
            raw.clear()
            if i not in (self.model.bos, self.model.eos):
                out.append(self.model.pieces[i])
        return ("".join(out) + raw.decode(errors="replace")).replace(SPACE, " ")

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str | None]]:
        """(ids with begin and end, text decoded from them or None) of each text."""
        ends = [np.array([i], "<u4").tobytes() for i in (self.model.bos, self.model.eos)]
        cut = [UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set().union(*cut))
        for words in cut:
            ids = b"".join(map(self.ids.__getitem__, words))
            yield ends[0] + ids + ends[1], "".join(map(self.texts.__getitem__, words))[1:] if self.decode else None


def piece_codes(text: Column, model_file: str, decode: bool = True) -> Column:
    """A struct of ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text made from them.

    Texts are encoded whole, with begin and end ids; NULL counts as empty.
    Without ``decode`` the second field is NULL. The model file is read here
    and travels with the function.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf("token_ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = Codec(PieceModel(model), decode)
        for batch in batches:
            texts = batch.fillna("").tolist()
            rows = [row for at in range(0, len(texts), 1000) for row in codec.encode(texts[at:at + 1000])]
            yield pd.DataFrame(rows, columns=["token_ids", "decoded"], dtype=object)

    return code(text)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and, if wanted, ``decoded``; columns of these names are replaced."""
    made = ["token_ids", "decoded"] if decode else ["token_ids"]
    codes = docs.select(F.struct("*").alias("row"), piece_codes(F.col(text), model_file, decode).alias("codes"))
    return codes.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in made],
                        *[F.col("codes")[c].alias(c) for c in made])


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, default_model()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
