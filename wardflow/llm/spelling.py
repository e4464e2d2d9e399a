"""Group the spellings of a word: which words lie one letter apart, and which form is meant.

Every word is cut into parts of at most PART letters. If two words differ by one
letter, the difference lies in one part, and all letters around that part, its
context, are the same. So each context holds a small trie of the parts found in
it, and all tries together are one distributed table of edges (node, letter,
child). A frontier of states (word, letters to match, node, edits) walks down
the tries level by level, one join with the edges for each level, and each edge
either matches a letter or spends the only edit. States that reach a word's end
with one edit are neighbours.

Contexts keep the frontier small, a node has no more edges than the alphabet has
letters, and the number of joins is PART, however long the words are. Nodes are
named by hashes; an exact comparison at the end drops pairs that a clash of
hashes made up.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.text import text_of
from wardflow.operators.staging import Stager

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letters of a word that are open to an edit at a time, and so the depth of the tries.
PART = 4


def count_words(documents: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word and n, its occurrences, for all letter runs of the texts; only A-Z are lower-cased."""
    lower = F.translate(text_of(), string.ascii_uppercase, string.ascii_lowercase)
    words = documents.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _parts(words: DataFrame, longer: int) -> DataFrame:
    """id, node and part for each part of each word, cut as if the word had ``longer`` more letters.

    ``node`` names the context: the length cut for, the part's place and the letters on both sides.
    """
    size = F.length("word") + longer
    start = F.explode(F.sequence(F.lit(0), size - 1, F.lit(PART)))
    placed = words.select("word", size.alias("size"), start.alias("start"))
    after = F.greatest(F.col("size") - F.col("start") - PART, F.lit(0))  # letters behind the part
    part = F.substr("word", F.col("start") + 1, F.length("word") - F.col("start") - after)
    suffix = F.substr("word", F.length("word") - after + 1, after)
    context = F.xxhash64("size", "start", F.substr("word", F.lit(1), F.col("start")), suffix)
    return placed.select(F.xxhash64("word").alias("id"), context.alias("node"), part.alias("part"))


def _trie_edges(words: DataFrame) -> DataFrame:
    """step, node, letter and child; the child of a part's last letter is the word's id."""
    parts = _parts(words, 0).withColumn("step", F.explode(F.sequence(F.lit(1), F.length("part"))))

    def below(letters: Column) -> Column:
        return F.when(letters == 0, F.col("node")).otherwise(F.xxhash64("node", F.substr("part", F.lit(1), letters)))

    ends = F.col("step") == F.length("part")
    return parts.select("step", below(F.col("step") - 1).alias("node"), F.substr("part", F.col("step"), F.lit(1)).alias("letter"),
                        F.when(ends, F.col("id")).otherwise(below(F.col("step"))).alias("child"), ends.alias("ends")).distinct()


def near_pairs(words: DataFrame, stage: Stager) -> DataFrame:
    """word and near_word for all pairs of ``words`` one letter apart, in both directions."""
    edges = stage(_trie_edges(words), "edges")
    # Against words of the same length the edit replaces a letter; against longer ones it inserts one.
    frontier = (_parts(words, 0).withColumn("inserts", F.lit(False))
                .unionByName(_parts(words, 1).withColumn("inserts", F.lit(True)))
                .withColumnRenamed("part", "rest").withColumn("edited", F.lit(False)))
    found = None
    for step in range(1, PART + 1):
        level = edges.where(F.col("step") == step).select("node", "letter", "child", "ends")
        matches = F.substr("rest", F.lit(1), F.lit(1)) == F.col("letter")
        walked = frontier.join(level, "node").where(matches | ~F.col("edited")).select(
            "id", F.col("child").alias("node"), "ends", "inserts", (F.col("edited") | ~matches).alias("edited"),
            F.when(matches | ~F.col("inserts"), F.expr("substr(rest, 2)")).otherwise(F.col("rest")).alias("rest"))
        walked = stage(walked.where(F.col("edited") | ~F.col("ends")), f"level-{step}")
        arrived = walked.where("ends").select("id", F.col("node").alias("near_id"), "inserts")
        found = arrived if found is None else found.unionByName(arrived)
        frontier = walked.where("NOT ends").drop("ends")
    back = found.where("inserts").select(F.col("near_id").alias("id"), F.col("id").alias("near_id"))
    pairs = found.select("id", "near_id").unionByName(back).distinct()
    names = words.select("word", F.xxhash64("word").alias("id"))
    named = pairs.join(names, "id").join(names.withColumnsRenamed({"word": "near_word", "id": "near_id"}), "near_id")
    return named.where(F.levenshtein("word", "near_word", 1) == 1).select("word", "near_word")


def _roots(forms: DataFrame, most: int, factor: int, stage: Stager) -> DataFrame:
    """word and root: the last word that forms lead to.

    A form occurs ``factor`` times as often as its word, which bounds the
    length of a chain; each round doubles the part of it that is followed.
    """
    links = math.ceil(math.log(max(most, factor), factor))
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(math.ceil(math.log2(links)) if links > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def group_spellings(documents: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Frequent words of the texts, each with the form that it is probably a spelling of.

    ``documents`` needs a column text; null and empty texts have no words, each
    copy of a row counts, other columns are ignored, and an empty table gives an
    empty result. Words are runs of Latin letters with at least ``min_length``
    letters and ``min_count`` occurrences (n). Two are near if one inserted,
    deleted or replaced letter leads from one to the other. The form is the near
    word with the largest n (on ties the first in code-point order) if that is at
    least ``factor`` times the word's own, else null; the root is the last word
    that following forms leads to. Returns word, n, n_near, form, form_n, root.
    """
    stage = Stager(documents.sparkSession)
    words = stage(count_words(documents, min_length, min_count), "words")
    others = words.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near_word").alias("form")))
    near = (near_pairs(words, stage).join(others, "near_word").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    known = words.join(near, "word", "left")
    is_form = -F.col("best.minus_n") >= factor * F.col("n")
    judged = stage(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
                                F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).head()[0] or 0
    roots = _roots(judged.where(F.col("form").isNotNull()), most, factor, stage)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
