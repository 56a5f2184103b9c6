"""Token counts of whole texts under a SentencePiece vocabulary.

No piece of such a vocabulary reaches across the start of a word, so a text's
count is the sum of the counts of its pre-tokens: a run of spaces with the word
behind it, or a line break with the word behind it.  Two tiers answer for a
pre-token.  The first is a broadcast table of the corpus's most frequent
pre-tokens, bounded in entries and in entry length; the second is each worker's
own cache, filled by encoding what the first misses.  Texts stay where they are
read: only the workers' short lists of frequent pre-tokens are ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from tickbars.llm.tables import read_table

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")
WHOLE_TEXT = re.compile(r"(?s).+")
CROSSES_WORDS = re.compile(f"[^{SPACE}]{SPACE}|\n")

FREQUENT_ENTRIES = 65_536
MAX_ENTRY_CHARS = 64
CACHE_ENTRIES = 400_000
MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def pre_token_pattern(model: bytes) -> re.Pattern:
    """How texts may be cut for this model: at word starts, or not at all.

    A model that rewrites its input, or that has a piece reaching over a word
    start or a line break, gets every text in one piece.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    norm = proto.normalizer_spec
    plain = norm.name == "identity" and norm.add_dummy_prefix and not norm.remove_extra_whitespaces
    if not plain or any(CROSSES_WORDS.search(p.piece) for p in proto.pieces):
        return WHOLE_TEXT
    return PRE_TOKEN


def pre_tokens(text: str | None, pattern: re.Pattern) -> list[str]:
    if not text:
        return []
    return [text] if pattern is WHOLE_TEXT else pattern.findall(SPACE + text.replace(" ", SPACE))


class PreTokenLengths(dict):
    """Tokens per pre-token: the frequent ones given, the others encoded once and kept while there is room."""

    def __init__(self, model: bytes, frequent: dict[str, int], whole_texts: bool):
        super().__init__(frequent)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent = frequent
        self.whole_texts = whole_texts

    def __missing__(self, pre_token: str) -> int:
        n = self.encoded_length(pre_token)
        if len(pre_token) <= MAX_ENTRY_CHARS:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[pre_token] = n
        return n

    def encoded_length(self, pre_token: str) -> int:
        """The encoder puts a space mark before its input, which a word has already and a line break has not."""
        if self.whole_texts:
            return len(self.encoder.encode(pre_token))
        if pre_token == SPACE:
            return 1
        if pre_token[0] == SPACE:
            return len(self.encoder.encode(pre_token[1:]))
        return len(self.encoder.encode(pre_token)) - 1


def frequent_pre_tokens(documents: DataFrame, pattern: re.Pattern, entries: int = FREQUENT_ENTRIES,
                        text_col: str = "text") -> list[str]:
    """The corpus's most frequent pre-tokens, counted over every text.

    Each task counts its own texts and reports at most ``entries`` pre-tokens,
    so what is exchanged depends on the number of tasks, not on the text.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch[text_col]:
                seen.update(pre_tokens(text, pattern))
                if len(seen) > 8 * entries:
                    seen = Counter(dict(seen.most_common(2 * entries)))
        top = [(t, n) for t, n in seen.most_common(entries) if n > 1 and len(t) <= MAX_ENTRY_CHARS]
        if top:
            yield pd.DataFrame(top, columns=["pre_token", "n"])

    totals = documents.select(text_col).mapInPandas(count, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    return [r["pre_token"] for r in totals.orderBy(F.desc("n"), "pre_token").limit(entries).collect()]


def count_tokens(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row, in whole texts and without special tokens.

    A null or empty text has no bytes and no tokens.  Repeated rows and null ids
    are counted like any other row; other columns are left out.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    pattern = pre_token_pattern(model)
    whole = pattern is WHOLE_TEXT
    frequent: dict[str, int] = {}
    if not whole:
        lengths = PreTokenLengths(model, {}, whole)
        frequent = {t: lengths.encoded_length(t) for t in frequent_pre_tokens(documents, pattern, text_col=text_col)}
    shared = documents.sparkSession.sparkContext.broadcast((model, frequent))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = PreTokenLengths(*shared.value, whole)
        for batch in batches:
            texts = batch[text_col]
            yield pd.DataFrame({
                id_col: batch[id_col],
                "n_bytes": [len(t.encode()) if t else 0 for t in texts],
                "n_tokens": [sum(map(lengths.__getitem__, pre_tokens(t, pattern))) for t in texts],
            })

    schema = T.StructType([documents.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return documents.select(id_col, text_col).mapInPandas(count, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training context."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
