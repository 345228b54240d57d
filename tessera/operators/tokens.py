"""Tokenizers over whole columns: encode, count, decode.

A tokenizer is a picklable description loaded once per Python worker, like a
model backend.  Encoding and decoding run in iterator pandas UDFs over Arrow
batches.  The code-point tokenizer (one token per Unicode code point) also
has a JVM-side count, so budget checks with it need no Python worker.
"""

from __future__ import annotations

import threading
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

_LOADED: dict[str, object] = {}
_LOCK = threading.Lock()


class Tokenizer:
    name = "tokenizer"

    def cache_key(self) -> str:
        return self.name

    def load(self):
        return self

    def loaded(self):
        with _LOCK:
            t = _LOADED.get(self.cache_key())
            if t is None:
                t = self.load()
                _LOADED[self.cache_key()] = t
        return t

    # Methods of a loaded tokenizer.
    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        raise NotImplementedError

    def decode(self, ids: Sequence[Sequence[int]]) -> list[str]:
        raise NotImplementedError

    def count(self, texts: Sequence[str]) -> list[int]:
        return [len(x) for x in self.encode(texts)]

    def count_column(self, text: Column) -> Column | None:
        """A JVM expression counting tokens, when the tokenizer allows one."""
        return None


class CodePointTokenizer(Tokenizer):
    """One token per Unicode code point; ids are the code points themselves."""

    name = "code-point"

    def encode(self, texts):
        return [[ord(ch) for ch in t] for t in texts]

    def decode(self, ids):
        return ["".join(chr(i) for i in seq) for seq in ids]

    def count(self, texts):
        return [len(t) for t in texts]

    def count_column(self, text):
        return F.length(text)


class HuggingFaceTokenizer(Tokenizer):
    """A tokenizer file of the `tokenizers` library (for example a BPE vocabulary)."""

    def __init__(self, path: str, add_special_tokens: bool = True):
        self.path = path
        self.add_special_tokens = add_special_tokens
        self.name = f"hf:{path}:{add_special_tokens}"

    def load(self):
        return _LoadedHF(self)


class _LoadedHF(Tokenizer):
    def __init__(self, spec: HuggingFaceTokenizer):
        from tokenizers import Tokenizer as _T

        self.tok = _T.from_file(spec.path)
        self.add_special_tokens = spec.add_special_tokens

    def encode(self, texts):
        return [e.ids for e in self.tok.encode_batch(list(texts), add_special_tokens=self.add_special_tokens)]

    def decode(self, ids):
        return self.tok.decode_batch([list(x) for x in ids], skip_special_tokens=True)


class SentencePieceTokenizer(Tokenizer):
    """A `sentencepiece` model file."""

    def __init__(self, path: str):
        self.path = path
        self.name = f"spm:{path}"

    def load(self):
        return _LoadedSPM(self)


class _LoadedSPM(Tokenizer):
    def __init__(self, spec: SentencePieceTokenizer):
        import sentencepiece as spm

        self.sp = spm.SentencePieceProcessor(model_file=spec.path)

    def encode(self, texts):
        return self.sp.encode(list(texts))

    def decode(self, ids):
        # Control pieces (the special tokens) decode to nothing.
        return [self.sp.decode([int(i) for i in x]) for x in ids]


def _ship() -> None:
    from pyspark.sql import SparkSession

    from tessera.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def tokenize_column(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Token ids of each text, with no truncation or padding; null stays null."""

    _ship()

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = tokenizer.loaded()
        for s in batches:
            mask = s.notna()
            out = pd.Series([None] * len(s), index=s.index, dtype=object)
            if mask.any():
                out[mask] = pd.Series(tok.encode(s[mask].tolist()), index=s[mask].index, dtype=object)
            yield out

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_column(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Text of each id array, special tokens dropped and spacing left alone."""

    _ship()

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tok = tokenizer.loaded()
        for s in batches:
            mask = s.notna()
            out = pd.Series([None] * len(s), index=s.index, dtype=object)
            if mask.any():
                out[mask] = pd.Series(tok.decode([list(x) for x in s[mask]]), index=s[mask].index, dtype=object)
            yield out

    return decode(F.col(ids) if isinstance(ids, str) else ids)


def count_tokens(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Token count per text: JVM-side where the tokenizer allows it."""
    t = F.col(text) if isinstance(text, str) else text
    jvm = tokenizer.count_column(t)
    if jvm is not None:
        return jvm.cast("int")
    return F.size(tokenize_column(t, tokenizer)).cast("int")


def token_budget(df: DataFrame, prompt: str, max_length: Column | int, tokenizer: Tokenizer) -> DataFrame:
    """Prompt tokens, tokens left for the completion, and whether none are left.

    The model's limit covers prompt plus completion, so a prompt of
    `max_length - 1` tokens leaves one and one of `max_length` leaves none.
    """
    ml = F.lit(max_length) if isinstance(max_length, int) else max_length
    n = count_tokens(prompt, tokenizer)
    return (
        df.withColumn("prompt_tokens", n)
        .withColumn("budget", F.greatest(ml.cast("int") - F.col("prompt_tokens"), F.lit(0)).cast("int"))
        .withColumn("over_budget", F.col("budget") == 0)
    )
