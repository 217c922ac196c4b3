"""Token ids of texts by a library's tokenizer, asked once per distinct word.

Running text repeats its words, and none of the tokenizers here forms a token
across the start of a word. So a text's ids are those of its words in turn, and
a word met before needs no second encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words remembered per process (about 200 MB). When half of them are new, those not met since leave.
REMEMBERED = 1_000_000

#: Characters beyond which a word is not remembered.
LONG_WORD = 100

#: Latin and Cyrillic letters, of which most words consist.
LETTERS = [chr(i) for i in (*range(65, 91), *range(97, 123), *range(0xC0, 0x250), *range(0x400, 0x530)) if chr(i).isalpha()]

#: Letters and digits before ASCII marks. But for the apostrophe, such marks are never in one token with what is before them.
_CLOSED = re.compile(rf"([0-9{''.join(LETTERS)}]+)([!-&(-/:-@\[-`{{-~]+)")


class WordIds(dict):
    """Word -> the bytes of its token ids, four for each, found when a word is first asked for.

    ``encode`` gives the ids of a word. With ``lower`` it does not tell capital
    letters from small ones.
    """

    def __init__(self, encode: Callable[[str], list[int]], lower: bool = False):
        super().__init__()
        self._encode, self.lower, self._older = encode, lower, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._found(word)
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED // 2:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _found(self, word: str) -> bytes:
        if self.lower and word.isascii() and word != (small := word.lower()):
            return self[small]
        if closed := _CLOSED.fullmatch(word):
            return self[closed[1]] + self[closed[2]]
        return array("I", self._encode(word)).tobytes()


def share_file(spark: SparkSession, path: str) -> str:
    """Send a tokenizer's file (a few megabytes at most) to all executors; its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=4)
def json_word_ids(name: str) -> WordIds:
    """Ids by a JSON file of the ``tokenizers`` library, one store per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    # What the model sees of each letter. It gets words of letters alone directly, which takes a third of the time.
    seen = {letter: tokenizer.pre_tokenizer.pre_tokenize_str(normal(letter)) for letter in LETTERS}
    seen = {letter: parts[0][0] for letter, parts in seen.items() if len(parts) == 1}
    known, table, model = seen.keys(), str.maketrans(seen), tokenizer.model

    def encode(word: str) -> list[int]:
        if word and known >= set(word):
            return [token.id for token in model.tokenize(word.translate(table))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordIds(encode, normal("A") == "a")
