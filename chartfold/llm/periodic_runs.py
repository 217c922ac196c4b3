"""Passages that repeat a few words over and over, found while the text is read.

A stretch of words with period ``q`` consists of squares: some words, and the same
words again. Whenever a block of words whose length and end are multiples of a power
of two is complete, a catcher looks for the block a short way back. A hit gives a
period; from then on every appended word is compared with the one a period before,
and each match is one more square, merged into the same run. A block of size ``b``
serves just the periods for which any long enough run holds such a block after its
first period, so the blocks of all sizes together miss none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartfold.llm.texts import map_texts

#: Bytes per word in the text that is searched.
_WIDTH = 4


class _Codes(dict):
    """Word -> its number as bytes, given at the first sight of a word."""

    def __missing__(self, word: bytes) -> bytes:
        code = self[word] = len(self).to_bytes(_WIDTH, "little")
        return code


class RunFinder:
    """Finds the runs of a text whose words arrive one after another.

    A run is a stretch that no neighbouring word extends, with smallest period
    ``q`` and at least ``repeats * q`` and ``shortest`` words.
    """

    def __init__(self, repeats: int = 4, shortest: int = 6):
        if repeats < 2:
            raise ValueError("a run repeats its period at least twice")
        self.repeats, self.shortest = repeats, shortest
        self._codes, self._text = _Codes(), bytearray()
        self._open: list[tuple[int, int]] = []  # start and period of stretches that last until now
        self._runs: list[tuple[int, int, int]] = []
        self._least = next(b for b in (1, 2, 4) if len(self._periods(b)))

    def _periods(self, size: int) -> range:
        """The periods whose runs always hold a whole block of ``size`` words, but perhaps none of twice the size."""
        k = self.repeats - 1
        return range(-(-(2 * size - 1) // k), -(-(4 * size - 1) // k))

    def extend(self, words: list[bytes]) -> None:
        """Append words."""
        codes, text, step = self._codes, self._text, _WIDTH * self._least
        for word in words:
            text += codes[word]
            if self._open:
                self._advance()
            if not len(text) % step:
                self._catch(len(text) // _WIDTH)

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of all runs of the words so far, by start, then period."""
        return sorted(self._runs + self._lasting(self._open, len(self._text) // _WIDTH))

    def _advance(self) -> None:
        """Compare the last word with the one a period before, for each open stretch."""
        text, last = self._text, self._text[-_WIDTH:]
        n = len(text)
        ended = [x for x in self._open if text[n - _WIDTH * (x[1] + 1) : n - _WIDTH * x[1]] != last]
        if ended:
            self._open = [x for x in self._open if x not in ended]
            self._runs += self._lasting(ended, n // _WIDTH - 1)

    def _lasting(self, stretches: list[tuple[int, int]], end: int) -> list[tuple[int, int, int]]:
        """Those of the stretches up to ``end`` that are long enough, each with its smallest period."""
        smallest: dict[int, int] = {}
        for start, period in stretches:
            if end - start >= max(self.shortest, self.repeats * period):
                smallest[start] = min(period, smallest.get(start, period))
        return [(start, end - start, period) for start, period in smallest.items()]

    def _catch(self, end: int) -> None:
        """Look for each block that ends at ``end`` a short way back."""
        text, size = self._text, self._least
        while not end % size:
            start, periods = end - size, self._periods(size)
            if start < periods.start:
                return
            first = max(0, start - periods.stop + 1)
            # Inside a run of a small period, all periods that could be found are its multiples.
            if not any(s <= first and p <= size for s, p in self._open):
                block, at = text[_WIDTH * start :], _WIDTH * first
                stop = _WIDTH * (end - periods.start)
                while (at := text.find(block, at, stop)) >= 0:
                    if at % _WIDTH == 0:
                        self._found(at // _WIDTH, start, size)
                    at += 1
            size *= 2

    def _found(self, at: int, start: int, size: int) -> None:
        """Open the stretch that makes the block at ``start`` equal the one at ``at``, unless it is known."""
        period = start - at
        if any(s <= at and (p == period or p < period and p <= size) for s, p in self._open):
            return
        self._open.append((at - self._equal_before(at, start), period))

    def _equal_before(self, a: int, b: int) -> int:
        """How many words before ``a`` equal those before ``b``; looks at twice as many each time."""
        text, known, step = self._text, 0, 1
        while step:
            x, y = _WIDTH * (a - known), _WIDTH * (b - known)
            if step <= a - known and text[x - _WIDTH * step : x] == text[y - _WIDTH * step : y]:
                known, step = known + step, step * 2
            else:
                step //= 2
        return known


def find_runs(docs: DataFrame, text: str = "text", repeats: int = 4, shortest: int = 6, keep: list[str] | None = None) -> DataFrame:
    """Append the runs of every whole text, and the text with each run cut down to its first period.

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists
    ``start, length, period``, ordered by start, then period; ``collapsed`` holds
    the words left, joined by single spaces. Both are empty for null and empty
    texts. ``keep`` names the columns to pass on, all by default; one that bears
    the name of a new column is replaced by it. Repeated rows are treated alike.
    """

    def start():
        def compute(texts: list[bytes | None]) -> list[list]:
            found, left = [], []
            for data in texts:
                words = (data or b"").split()
                finder = RunFinder(repeats, shortest)
                finder.extend(words)
                runs = finder.runs()
                for at, length, period in runs:
                    words[at + period : at + length] = [None] * (length - period)
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                left.append(b" ".join([w for w in words if w is not None] if runs else words).decode("utf-8", "replace"))
            return [found, left]

        return compute

    return map_texts(docs, text, start, {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}, keep)
