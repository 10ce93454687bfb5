"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of its own passages. A text is compressed
with every dictionary; the language whose dictionary makes it smallest wins, and a narrow lead over
the next one counts as unsure. Long texts are compressed block by block, so that every part is read
against the dictionaries rather than against the text's own beginning.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import map_texts, text_or_empty
from eventlens.llm.toxicity import LETTERS

DICTIONARY_BYTES = 32 << 10
BLOCK_BYTES = 2048
UNKNOWN = "und"
#: A passage joins a language's dictionary if its own language compresses it this much better.
PURE = 0.93


def letters_of(text: str) -> bytes:
    """Lower-case letters in UTF-8, with one space for anything between words."""
    return b" ".join(text.lower().encode().translate(LETTERS).split())


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=BLOCK_BYTES, dict_size=len(dictionary), min_match=4, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Classifier:
    """Compressors by language, in name order; equal sizes go to the first."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._by = {name: compressor(dictionaries[name]) for name in sorted(dictionaries)}

    def sizes(self, letters: bytes) -> dict[str, int]:
        blocks = [letters[k:k + BLOCK_BYTES] for k in range(0, len(letters), BLOCK_BYTES)]
        return {name: sum(len(c.compress(b)) for b in blocks) for name, c in self._by.items()}

    def classify(self, text: str, least_lead: float = 0.01) -> tuple[str, float, bool]:
        """Language, its share of belief, and whether its lead over the next language is clear."""
        if not self._by or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(letters_of(text))
        best, *others = sorted(sizes, key=sizes.get)
        belief = 1 / sum(math.exp((sizes[best] - size) / 4) for size in sizes.values())
        return best, belief, not others or sizes[best] <= (1 - least_lead) * sizes[others[0]]


def build_dictionaries(texts: list[tuple[str, str]], most: int = DICTIONARY_BYTES, seed: int = 3) -> dict[str, bytes]:
    """A dictionary for each language from ``(text, language)`` pairs.

    Texts can quote other languages. Passages (lines) that a first set of dictionaries finds clearly in
    their text's language make up the final one; a language with too few of them keeps its first.
    """
    rnd, lines = random.Random(seed), {}
    for text, lang in texts:
        lines.setdefault(lang, {}).update(dict.fromkeys(filter(None, map(letters_of, text.split("\n")))))
    shuffled = {lang: rnd.sample(sorted(own), len(own)) for lang, own in lines.items()}
    chosen = {lang: _packed(own, most) for lang, own in shuffled.items()}
    for _ in range(2):
        by, better = Classifier(chosen), {}
        for lang, own in shuffled.items():
            pure, held = [], 0
            for line in own:
                if len(line) >= 60 and held < most:
                    sizes = by.sizes(line)
                    size = sizes.pop(lang)
                    if size < PURE * min(sizes.values(), default=math.inf):
                        pure.append(line)
                        held += len(line)
            better[lang] = _packed(pure, most) if held >= most // 4 else chosen[lang]
        chosen = better
    return chosen


def _packed(lines: list[bytes], most: int) -> bytes:
    return b"\n".join(lines)[:most] or b"\n" * 8


def learn(labelled: DataFrame, texts_per_language: int = 1000, longest: int = 20_000) -> dict[str, bytes]:
    """Dictionaries from ``text, lang`` rows: about ``texts_per_language`` random texts of each language,
    of up to ``longest`` characters. Rows without text or language are left out."""
    rows = labelled.filter(F.col("lang").isNotNull() & F.length("text").between(1, longest)).select("text", "lang")
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return {}
    shares = {lang: min(1.0, texts_per_language / n) for lang, n in counts.items()}
    return build_dictionaries(sorted((r.text, r.lang) for r in rows.sampleBy("lang", shares, seed=5).collect()))


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text",
             least_lead: float = 0.01) -> DataFrame:
    """``doc_id, lang_pred, score, sure`` for every row, from its whole text.

    ``und`` stands for NULL texts and texts without a letter. ``sure`` is false where the lead over the
    next language is under ``least_lead`` of the size; callers that want to reject those can. Repeated
    rows get the same answer; columns other than the two named are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def step():
        by = Classifier(shared.value)

        def on_slice(part: pa.RecordBatch) -> pa.RecordBatch:
            lang, score, sure = zip(*(by.classify(t, least_lead) for t in part.column(1).to_pylist()))
            return pa.RecordBatch.from_arrays([part.column(0), pa.array(lang), pa.array(score), pa.array(sure)],
                                              names=["doc_id", "lang_pred", "score", "sure"])

        return on_slice

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")),
                     f"doc_id {kind}, lang_pred string, score double, sure boolean", step)
