"""Licence texts in documents, by diagonal voting.

Every pair of neighbouring words of a document is joined to the places where
licence phrases hold it. A hit votes for its diagonal, the difference of both
places. Hits on one diagonal are a verbatim passage, and neighbouring diagonals
together are one with words put in or left out. A passage is then verified by the
words of the statement that its hits found in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labels and phrases whose every verbatim place counts.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Longer statements, found even with a changed word: label and text. What stands in brackets tells
#: licences apart and must be there word for word.
STATEMENTS = {
    "agpl-3.0": "licensed under the [gnu affero general] public license [version 3]",
    "apache-2.0": "licensed under [the apache] license [version 2 0]",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "licensed under [cc by 4 0]",
    "cc-by-nc-4.0": "licensed under [cc by nc 4 0]",
    "cc-by-sa-4.0": "licensed under [cc by sa 4 0]",
    "gpl-3.0": "licensed under the [gnu general] public license [version 3]",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-release": "released under [the mit] license",
    "mpl-2.0": "subject to the terms of the [mozilla public] license v [2 0]",
}

#: Words of a statement for each of which one may differ (one at least), and words that may be put in or left out.
WORDS_PER_CHANGE = 10
DRIFT = 3


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _templates(df: DataFrame, phrases: dict[str, str], statements: dict[str, str]) -> DataFrame:
    """All word pairs of the phrases, with their place ``at``, and how many ``words`` and ``firm`` pairs a phrase has."""
    rows = []
    for verbatim, texts in ((True, phrases), (False, statements)):
        for label, text in texts.items():
            words, number = text.replace("[", "").replace("]", "").split(), len({r[2] for r in rows})
            opened, firm = False, []
            for word in text.split():
                opened = opened or word.startswith("[")
                firm.append(verbatim or opened and not word.endswith("]"))
                opened = opened and not word.endswith("]")
            firm = firm[:-1]
            rows += [(a, b, number, label, verbatim, i, firm[i], len(words), sum(firm)) for i, (a, b) in enumerate(zip(words, words[1:]))]
    schema = "one string, other string, template int, label string, verbatim boolean, at int, fixed boolean, words int, firm int"
    table = df.sparkSession.createDataFrame(rows, schema)
    return table.withColumn("pair", F.xxhash64("one", "other"))


def find_licenses(
    docs: DataFrame,
    id_: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    statements: dict[str, str] = STATEMENTS,
) -> DataFrame:
    """One row per document with the licences that its text names.

    Columns: ``id_``; ``n_words``; ``n_base``, the places where all words of a
    phrase stand in a row; ``first_word`` and ``last_word``, the smallest and
    largest start of these; ``base_labels`` and ``labels``, arrays of the phrases'
    labels and of all; ``score``, the largest share of its words that a found
    phrase or statement has in the document.

    Words are runs of ASCII letters, digits and non-ASCII characters after A-Z
    are lower-cased. Null and empty texts have none. Phrases and statements need
    two words at least. Rows with one id count as one document with the words of
    the longest.
    """
    separators = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words = F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), separators), lambda w: w != "")
    split = docs.select(F.col(id_).alias("id"), words.alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("one"), F.expr("slice(words, 2, size(words))").alias("other"))
    placed = split.select("id", F.size("words").alias("n_words"), F.posexplode_outer(pairs).alias("place", "pair"))
    placed = placed.select("id", "n_words", "place", F.col("pair.one").alias("w1"), F.col("pair.other").alias("w2"))

    # the phrases are a fixed short list, so their table can go to every task
    templates = F.broadcast(_templates(docs, phrases, statements))
    same = (F.xxhash64("w1", "w2") == F.col("pair")) & (F.col("w1") == F.col("one")) & (F.col("w2") == F.col("other"))
    hits = placed.join(templates, same, "left").where("template is not null or place is null or place = 0")

    template = ["id", "template", "label", "verbatim", "words", "firm"]
    places = F.collect_set(F.struct("at", "fixed")).alias("places")
    votes = hits.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(F.max("n_words").alias("n_words"), places)
    # a diagonal more than DRIFT from the one before starts a new passage; verbatim phrases allow no drift
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    begins = F.when(F.col("verbatim") | gap.isNull() | (gap > DRIFT), 1).otherwise(0)
    passages = votes.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(by_diagonal))
    # each place of a statement counts once, however often its words are repeated nearby
    passages = passages.groupBy(*template, "passage").agg(
        F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")
    )
    in_place = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.array(p["at"], p["at"] + 1)))))
    share = in_place / F.col("words")
    firm = F.size(F.filter("places", lambda p: p["fixed"])) == F.col("firm")
    base = F.col("verbatim") & firm
    changes = F.greatest(F.lit(1), F.floor(F.col("words") / WORDS_PER_CHANGE))
    found = firm & (F.col("verbatim") | (in_place >= F.col("words") - changes))
    return passages.groupBy(F.col("id").alias(id_)).agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("bigint").alias("last_word"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
    )
