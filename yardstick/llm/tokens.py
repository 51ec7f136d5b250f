"""Token counts with a whole-token shortcut.

Byte-level BPE first cuts a text into pre-tokens and merges each by itself.
Most pre-tokens of ordinary text are entries of the vocabulary that the
merges rebuild as one token.  Which entries those are is settled once with
the tokenizer itself; afterwards they are only counted, and just the other
pre-tokens are merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split of byte-level BPE: contractions, then letters, digits or other
#: signs with a space before them, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct merged pre-tokens whose counts a task remembers at a time.
REMEMBERED = 300_000
#: Texts whose pre-tokens are merged together.
TOGETHER = 64
#: Longer pre-tokens are merged anew for each group of texts.
REMEMBERED_LENGTH = 64

#: Byte-level BPE writes each byte as a letter: printable ones as themselves,
#: the others in order as the letters from code point 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and that the merges give back as one token."""
    ids = range(tokenizer.get_vocab_size())
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if t and t not in special]
    single = [t for t in texts if "�" not in t and regex.fullmatch(PRE_TOKEN, t)]
    coded = tokenizer.encode_batch(single, add_special_tokens=False)
    return frozenset(t for t, code in zip(single, coded) if len(code.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts as ``tokenizer`` gives them, without special tokens added."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer = tokenizer
        self.cut = regex.compile(PRE_TOKEN).findall
        self.whole = whole
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, int] = {}

    def merged(self, pieces: list[str]) -> list[int]:
        """Tokens of each pre-token, by the model's merges alone."""
        merge = self.tokenizer.model.tokenize
        return [len(merge(piece.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS))) for piece in pieces]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  What the texts have left to merge is merged together, each pre-token once."""
        special = [i for i, text in enumerate(texts) if any(token in text for token in self.special)]
        cut = [self.cut(text) for text in texts]
        rest = [[piece for piece in pieces if piece not in self.whole] for pieces in cut]
        known = self.known
        fresh = list({piece for pieces in rest for piece in pieces if piece not in known})
        known.update(zip(fresh, self.merged(fresh)))
        totals = [len(all_) - len(left) + sum(map(known.__getitem__, left)) for all_, left in zip(cut, rest)]
        for piece in fresh:
            if len(piece) > REMEMBERED_LENGTH:
                del known[piece]
        if len(known) > REMEMBERED:
            known.clear()
        for i in special:
            totals[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return totals


def count_tokens(
    documents: DataFrame, tokenizer_json: str, text_column: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """``documents`` with the number of tokens of each whole text in ``output``.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer's JSON
    file without normaliser; it is sent along with the tasks, so only the
    caller needs the file.  Null and empty texts have 0 tokens.  Special
    strings inside a text count as the tokenizer treats them by default.
    """
    context = documents.sparkSession.sparkContext
    whole = context.broadcast((tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        content, known = whole.value
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        counter = TokenCounter(Tokenizer.from_str(content), known)
        for batch in batches:
            texts = [text or "" for text in batch]
            groups = (counter.count(texts[i : i + TOGETHER]) for i in range(0, len(texts), TOGETHER))
            yield pd.Series(list(chain.from_iterable(groups)), dtype="int64")

    return documents.withColumn(output, counted(F.col(text_column)))
