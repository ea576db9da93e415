"""Spelling variants of words, found by walking all words through a trie at once.

The trie is a table. A state says how far a word has come: its node, and whether it has used its one edit. Each level
joins all states with the letters that continue their node; the word's own letter leads on freely, another one costs
the edit. Where only one word is left below a letter, the two are compared and the walk ends.

A single edit leaves the first or the second half of a word alone. So words enter at the end of their first half, once as
written and once reversed, and never pass through the crowded nodes near the root. Words of one length share a trie: a word
looks for replaced letters among words of its own length and for its dropped letters among those one shorter."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrante.llm.common import map_texts
from quadrante.session import materialize

#: Latin letters with and without accents; only A-Z have their case removed.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Characters searched at once, and distinct words that a task holds before it passes their counts on.
SLICE, HELD_WORDS = 1 << 20, 500_000


def runs_of(text: str | None):
    """The maximal runs of letters of a text in lists, a slice at a time so that a long text needs little memory."""
    text, start = text or "", 0
    while start < len(text):
        cut = RUN.match(text, start + SLICE)
        end = cut.end() if cut else start + SLICE
        yield RUN.findall(text[start:end].encode().lower().decode())
        start = end


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters that occur ``least`` times or more in all texts together.

    Null and empty texts have no words. Repeated rows count each time."""

    def count(batches):
        found: Counter[str] = Counter()
        for (texts,) in batches:
            for t in texts:
                for runs in runs_of(t):
                    found.update(runs)
                    if len(found) > HELD_WORDS:
                        yield counted(found)
                        found = Counter()
        yield counted(found)

    def counted(found):
        words = [w for w in found if len(w) >= shortest]
        return {"word": words, "n": [found[w] for w in words]}

    return map_texts(docs, count, {"word": "string", "n": "long"}, text).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter(position: Column) -> Column:
    """The letter of ``word`` at ``position``, counted from 0."""
    return F.substring("word", position + 1, F.lit(1))


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: each two words of ``words`` (``word, n``, distinct) that one inserted, deleted or replaced letter parts.

    A pair appears once or more, in one direction. The walk takes one level for each letter of the longest beginning, beyond
    its half, that two words of one length share; levels are kept in the checkpoint folder."""
    length = F.char_length("word")
    ways = F.explode(F.array(*[F.struct(F.lit(back).alias("back"), (length - less).alias("target")) for back in (False, True) for less in (0, 1)])).alias("way")
    states = words.select("word", "n", ways).select(F.when(F.col("way.back"), F.reverse("word")).otherwise(F.col("word")).alias("word"), "n", "way.*", F.lit(False).alias("edited"))
    states = states.withColumn("depth", F.floor(F.col("target") / 2).cast("int"))
    states = states.withColumn("node", F.substring("word", F.lit(1), F.col("depth")))
    place, found = ["back", "target", "node"], []
    while True:
        below = (states.where((F.col("target") == length) & ~F.col("edited")).groupBy(*place, letter(F.col("depth")).alias("letter"))
                 .agg(F.count(F.lit(1)).alias("words"), F.min(F.struct("word", "n")).alias("only")))
        nodes = below.groupBy(*place).agg(F.collect_list(F.struct("letter", "words", "only")).alias("edges"))
        own, after = letter(F.col("depth")), letter(F.col("depth") + length - F.col("target"))
        open_edges = F.filter("edges", lambda e: F.when(F.col("edited"), e["letter"] == after).when(F.col("target") == length, e["letter"] >= own).otherwise(e["letter"].isin(own, after)))
        steps = states.join(nodes, place).withColumn("edge", F.explode(open_edges))
        steps = steps.select("word", "n", "back", "target", (F.col("edited") | (F.col("edge.letter") != own)).alias("edited"), (F.col("depth") + 1).alias("depth"),
                             F.concat("node", "edge.letter").alias("node"), F.when(F.col("edge.words") == 1, F.col("edge.only")).alias("only"))
        steps = materialize(steps.where("only is null or levenshtein(word, only.word, 1) = 1"))
        as_written = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c))
        found.append(steps.where("only is not null").select(as_written("word").alias("word"), "n", as_written("only.word").alias("other"), F.col("only.n").alias("other_n")))
        states = steps.where("only is null").drop("only")
        if states.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def last_forms(forms: DataFrame) -> DataFrame:
    """``from_word, root``: where the chain of forms that starts at each word of ``forms`` (``word, form``) ends. Steps double each round."""
    roots = forms.select(F.col("word").alias("from_word"), F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("from_word").alias("via"), F.col("root").alias("further"))
        stepped = materialize(roots.join(onward, F.col("root") == F.col("via"), "left").select("from_word", F.coalesce("further", "root").alias("root"), F.col("via").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for each of ``words`` (``word, n``, distinct).

    ``n_near`` counts the words one edit away. ``form`` is the commonest of them (of equals the first in code-point order) if it is at
    least ``ratio`` times, 2 or more, as common as the word, else null. ``root`` is where following the forms ends, the
    word itself if it has none. An empty table gives an empty one."""
    words = materialize(words.select("word", "n"))
    pairs = near_pairs(words)
    near = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n")).repartition("word").dropDuplicates(["word", "other"])
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best")
    near = near.groupBy(F.col("word").alias("of_word")).agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.rank") >= ratio * F.col("n")
    grouped = materialize(words.join(near, F.col("word") == F.col("of_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(grouped.where("form is not null"))
    return grouped.join(roots, F.col("word") == F.col("from_word"), "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spelling(docs: DataFrame, text: str = "text") -> DataFrame:
    """Spelling variants among the words of ``docs``, see :func:`spelling_variants`."""
    return spelling_variants(count_words(docs, text))
