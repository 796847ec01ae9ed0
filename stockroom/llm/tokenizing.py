"""Tokenizer loading and word-wise encoding shared by the token operators.

A tokenizer file is read once where the query is planned and reaches the tasks
as a broadcast string of a few MB, so executors need no copy of the file.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: A word together with the white space before it, or white space at the end.
WORD_WITH_SPACE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")

_loaded: dict[str, object] = {}


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Content of a ``tokenizers`` JSON file as a broadcast string."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def load_tokenizer(content: str):
    """Tokenizer of a JSON string; a Python worker parses it only once.

    It runs in one thread, as Spark gives every core a task of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    if content not in _loaded:
        _loaded.clear()
        _loaded[content] = tokenizers.Tokenizer.from_str(content)
    return _loaded[content]


def drops_white_space(tokenizer) -> bool:
    """Whether a text's ids are those of its blank-separated words in a row."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return all(ids(f"a{gap}b") == ids("a") + ids("b") for gap in (" ", "\n", " \n  "))


def ignores_case(tokenizer) -> bool:
    """Whether capital letters get the ids of small ones."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return ids("ABCDEFGHIJKLM NOPQRSTUVWXYZ") == ids("abcdefghijklm nopqrstuvwxyz")


def special_strings(tokenizer) -> tuple[str, ...]:
    """Strings that have an id of their own wherever a text has them, in just this case."""
    return tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())


#: Marks that no tokenizer here joins with a letter or digit in front of them.
MARKS = ".,!?*$%#&;:"


class WordCache:
    """What ``encode`` makes of each word, worked out once per distinct word.

    Natural text repeats its words, so most are looked up instead of encoded. A
    word with marks at its end is put together from the word and the marks, and
    with ``any_case`` an ASCII word from its small letters, so that only new
    stems are encoded; a word that would then hold one of the ``special``
    strings keeps its case. Words are kept in two generations of up to ``limit`` / 2:
    when the newer one is full it becomes the older one, whose words move up again
    when they are met, so that frequent words stay and memory is bounded.
    """

    def __init__(self, encode, any_case: bool = False, special: tuple[str, ...] = (), limit: int = 600_000):
        self.encode, self.any_case, self.special, self.limit = encode, any_case, special, limit
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def parts(self, word: str, special: tuple[str, ...]) -> tuple[str, str]:
        """A word's stem and the marks at its end."""
        stem = word.rstrip(MARKS)
        if not stem or not (stem[-1].isascii() and stem[-1].isalnum()):
            stem = word
        marks = word[len(stem) :]
        if self.any_case and stem.isascii():
            small = stem.lower()
            if not (special and any(string in small for string in special)):
                stem = small
        return stem, marks

    def look_up(self, words: list[str]) -> Iterator:
        """What each of the words is encoded as, in order."""
        new = set(words).difference(self.known)
        if len(self.known) + 3 * len(new) > self.limit // 2:
            self.older, self.known = self.known, {}
            new = set(words)
        if new:
            self.learn(new)
        return map(self.known.__getitem__, words)

    def learn(self, new: set[str]) -> None:
        """Make sure that these words are known."""
        known, older = self.known, self.older
        met = [word for word in new if word in older]
        known.update((word, older[word]) for word in met)
        new = new.difference(met)
        text = " ".join(new).lower()
        special = tuple(string for string in self.special if string in text)  # hardly ever any
        split = [self.parts(word, special) for word in new]
        unknown = {part for pair in split for part in pair}.difference(known)
        met = [part for part in unknown if part in older]
        known.update((part, older[part]) for part in met)
        unknown = list(unknown.difference(met))
        if unknown:
            known.update(zip(unknown, self.encode(unknown), strict=True))
        for word, (stem, marks) in zip(new, split, strict=True):
            known[word] = known[stem] + known[marks] if marks else known[stem]


_kept_words: dict[tuple[str, str], WordCache] = {}


def kept_words(purpose: str, content: str, make: Callable[[], WordCache]) -> WordCache:
    """This Python worker's word cache for a purpose and a tokenizer's ``content``.

    Spark gives the same worker one task after another, and each finds the words
    that earlier ones encoded. Only the latest cache is kept.
    """
    key = (purpose, content)
    if key not in _kept_words:
        _kept_words.clear()
        _kept_words[key] = make()
    return _kept_words[key]
