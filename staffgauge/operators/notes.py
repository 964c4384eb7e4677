"""Search the notes on time entries: a stored word index, and the most relevant notes for some words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgauge.sources.stages import RunStore

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How soon further occurrences of a word in a note stop adding to its score, and how much long notes are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The lower-cased words of a text: longest runs of letters, marks and digits of any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"({WORD})")), F.lower)


class NoteIndex:
    """Three stored tables that answer searches without reading the entries again.

    ``notes`` holds each different note once, with its number of words; ``postings`` how often each word
    comes in each note, in the order of the words, so a search reads only the parts of the files that may hold
    its own; ``uses`` the entries and people of each note.  The index is built once for given entries.
    """

    def __init__(self, entries: DataFrame):
        noted = entries.where("note is not null").select("entry_id", "associate", "note")
        self.store = RunStore(entries.sparkSession, [noted], "note index")
        note_id = F.unhex(F.md5("note")).alias("note_id")
        self.notes = self._stored(
            "notes", lambda: noted.select("note").distinct().select(note_id, "note", F.size(words_of(F.col("note"))).alias("length")).where("length > 0")
        )
        self.postings = self._stored("postings", self._postings, "word", "note_id")
        self.uses = self._stored("uses", lambda: noted.select(note_id, "entry_id", "associate").distinct(), "note_id")

    def _stored(self, name: str, build, *keys: str) -> DataFrame:
        stored = self.store.reusable(name)
        if stored is not None:
            return stored
        rows = build()
        return self.store.write(rows.repartitionByRange(*keys) if keys else rows, name, keys=keys)

    def _postings(self) -> DataFrame:
        each = self.notes.select("note_id", "length", F.explode(words_of(F.col("note"))).alias("word"))
        return each.groupBy("word", "note_id", "length").agg(F.count("*").alias("times"))

    def search(self, query: str, top_n: int = 20) -> DataFrame:
        """The ``top_n`` notes most relevant to the words of ``query``, best first.

        A word counts for more the fewer notes have it (BM25).  Scores are compared as shown, to six places;
        ties go to the smaller note.  Nothing is found for a query without words.
        """
        spark = self.notes.sparkSession
        wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(query)))).first()[0]
        total, mean = self.notes.agg(F.count("*"), F.avg("length")).first()
        found = self.postings.where(F.col("word").isin(wanted))
        having = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
        weight = F.lit(0.0)
        for word, n in having.items():
            weight = F.when(F.col("word") == word, F.log(F.lit(1 + (total - n + 0.5) / (n + 0.5)))).otherwise(weight)
        damped = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
        part = weight * (SATURATION + 1) * F.col("times") / (F.col("times") + damped)
        scores = found.groupBy("note_id").agg(F.round(F.sum(part), 6).alias("score"))
        # Texts are needed only for notes that reach the last place, ties included.
        least = scores.orderBy(F.desc("score")).limit(top_n).agg(F.min("score")).first()[0]
        ahead = scores.where(F.col("score") >= F.lit(least)).join(self.notes, "note_id")
        top = ahead.orderBy(F.desc("score"), "note").limit(top_n).select("note_id", "note", "score").collect()
        ranked = spark.createDataFrame(
            [(i, *row) for i, row in enumerate(top, 1)], "rank int, note_id binary, note string, score double"
        )
        return (
            self.uses.where(F.col("note_id").isin([F.lit(bytes(r["note_id"])) for r in top]))
            .join(F.broadcast(ranked), "note_id")
            .groupBy("rank", "note", "score")
            .agg(F.countDistinct("entry_id").alias("entries"), F.array_sort(F.collect_set("associate")).alias("associates"))
            .orderBy("rank")
        )


# -- reference SQL (DuckDB) for the words 'vendor rollback' -------------------------
NOTE_SEARCH_SQL = r"""
WITH notes AS (
    SELECT note, list_transform(regexp_extract_all(note, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM (SELECT DISTINCT note FROM time_entries WHERE note IS NOT NULL)),
docs AS (SELECT note, words, len(words) AS l FROM notes WHERE len(words) > 0),
totals AS (SELECT count(*) AS n, avg(l) AS a FROM docs),
hits AS (
    SELECT note, l, q.word, len(list_filter(words, lambda w: w = q.word)) AS f
    FROM docs CROSS JOIN (VALUES ('vendor'), ('rollback')) q(word)),
having_word AS (SELECT word, count(*) AS n FROM hits WHERE f > 0 GROUP BY word),
scores AS (
    SELECT note, round(sum(ln(1 + (t.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / t.a))), 6) AS score
    FROM hits JOIN having_word h USING (word) CROSS JOIN totals t WHERE f > 0 GROUP BY note),
top AS (SELECT row_number() OVER (ORDER BY score DESC, note) AS rank, note, score FROM scores ORDER BY rank LIMIT 20)
SELECT CAST(rank AS INTEGER) AS rank, note, score, count(DISTINCT entry_id) AS entries,
       coalesce(list_sort(list(DISTINCT associate) FILTER (associate IS NOT NULL)), []) AS associates
FROM top JOIN time_entries USING (note) GROUP BY rank, note, score
"""
