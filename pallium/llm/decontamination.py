"""Finding benchmark texts inside training documents with a positional inverted index.

The index lists, for each term of the benchmark, every document and position
where it stands. A phrase is searched from its rarest terms: their lists, each
shifted by the term's offset in the phrase, must agree on where the phrase would
start. The few places left are compared with the document word by word. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pallium.llm.tables import join_on_id, written

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All ASCII characters but digits and letters separate words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Lists that must agree on a start before a document is opened.
RAREST = 3


def _lower(word: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, _CAPITALS, _CAPITALS.lower()))


def _positions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """keys, n_words (in the row of position 0 alone), pos, term. Texts without words keep one row.

    A text that starts or ends with a separator has an empty term there.
    """
    parts = rows.select(*keys, F.split(F.coalesce("text", F.lit("")), _BETWEEN_WORDS).alias("parts"))
    blank = ((F.element_at("parts", 1) == "").cast("int")
             + ((F.size("parts") > 1) & (F.element_at("parts", -1) == "")).cast("int"))
    return parts.select(*keys, (F.size("parts") - blank).alias("n_words"), F.posexplode("parts").alias(
        "pos", "term")).select(*keys, F.when(F.col("pos") == 0, F.col("n_words")).alias("n_words"), "pos",
                               _lower(F.col("term")).alias("term"))


def benchmark_phrases(items: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = 13) -> DataFrame:
    """(phrase, item_id, terms): every run of ``window`` words; a shorter item is one phrase."""
    named = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    words = F.transform(F.filter(F.split("text", _BETWEEN_WORDS), lambda w: w != ""), _lower)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window - 1)))
    runs = named.select("item_id", words.alias("words")).where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("terms"))
    return runs.select(F.md5(F.array_join("terms", " ").cast("binary")).alias("phrase"),
                       "item_id", "terms").distinct()


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, n_words, pos, term) of each place in ``docs`` (doc_id, text) where one of ``terms`` stands.

    The row of position 0 is always there and holds the document's length; its
    term is null if it isn't one of ``terms``.
    """
    places = _positions(docs, ["doc_id"])
    wanted = terms.select(F.col("term").alias("wanted")).distinct()
    return written(places.join(wanted, F.col("term") == F.col("wanted"), "left").where(
        F.col("wanted").isNotNull() | (F.col("pos") == 0)).select(
            "doc_id", "n_words", "pos", F.col("wanted").alias("term")), "positional-index")


def _ranked_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, offset, term, n_terms, rank) from the rarest term on; phrases with an unseen term go."""
    seen = index.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("places"))
    terms = phrases.select("phrase", F.size("terms").alias("n_terms"), "terms").distinct().select(
        "phrase", "n_terms", F.posexplode("terms").alias("offset", "term"))
    by_phrase = Window.partitionBy("phrase")
    return terms.join(seen, "term").select(
        "phrase", "offset", "term", "n_terms",
        F.row_number().over(by_phrase.orderBy("places", "offset")).alias("rank"),
        F.count(F.lit(1)).over(by_phrase).alias("known")).where("known = n_terms").drop("known")


def phrase_starts(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """(phrase, doc_id, start) where the lists of each phrase's rarest terms agree.

    With ``slop``, terms may stand up to that many words away from their place in
    the phrase, counted from the rarest term.
    """
    ranked = written(_ranked_terms(index, phrases).where(F.col("rank") <= RAREST), "rarest-terms")
    lists = index.select("doc_id", "pos", F.col("term").alias("listed")).join(
        ranked, F.col("listed") == F.col("term")).select(
            "phrase", "doc_id", (F.col("pos") - F.col("offset")).alias("start"), "rank",
            F.least("n_terms", F.lit(RAREST)).alias("needed"))
    if slop == 0:
        # One bit per rank: rows that share an id list the same place more than once.
        return lists.groupBy("phrase", "doc_id", "start").agg(
            F.expr("bit_or(shiftleft(1, rank - 1))").alias("agree"), F.first("needed").alias("needed")).where(
                "agree = shiftleft(1, needed) - 1").select("phrase", "doc_id", "start")
    first = lists.where("rank = 1").select("phrase", "doc_id", "start", "needed")
    other = lists.where("rank > 1").select("phrase", "doc_id", F.col("start").alias("near"), "rank")
    reach = F.abs(F.col("near") - F.col("start")) <= slop
    near = first.join(other, ["phrase", "doc_id"], "left").groupBy("phrase", "doc_id", "start").agg(
        F.first("needed").alias("needed"), F.count_distinct(F.when(reach, F.col("rank"))).alias("agree"))
    return near.where("agree = needed - 1").select("phrase", "doc_id", "start")


def phrase_matches(docs: DataFrame, index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """(doc_id, row, phrase, start, n_terms) of the phrases that stand in ``docs`` (doc_id, text).

    ``row`` tells rows that share an id apart; its values mean nothing else.
    With ``slop`` 0 the words must follow each other as in the phrase. Otherwise
    every word must stand within ``slop`` words of the phrase's extent there.
    """
    texts = phrases.select("phrase", "terms").dropDuplicates(["phrase"])
    likely = phrase_starts(index, phrases, slop).join(texts, "phrase").groupBy("doc_id").agg(
        F.collect_list(F.struct("phrase", "start", "terms")).alias("likely"))
    opened = join_on_id(docs, likely, "doc_id", "doc_id").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "likely",
        F.transform(F.split("text", _BETWEEN_WORDS), _lower).alias("words"))

    def stands(words: Column, c: Column) -> Column:
        if slop == 0:
            return (c["start"] >= 0) & (F.slice(words, F.greatest(c["start"], F.lit(0)) + 1,
                                                F.size(c["terms"])) == c["terms"])
        begin = F.greatest(c["start"] - slop, F.lit(0))
        near = F.slice(words, begin + 1, c["start"] + F.size(c["terms"]) + slop - begin)
        return F.size(F.array_except(c["terms"], near)) == 0

    # The words are bound once per document by the outer function, not per place.
    found = F.flatten(F.transform(F.array("words"), lambda w: F.filter("likely", lambda c: stands(w, c))))
    return opened.select("doc_id", "row", F.explode(found).alias("m")).select(
        "doc_id", "row", "m.phrase", "m.start", F.size("m.terms").alias("n_terms"))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13,
                  least_share: float = 0.05) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items and whether it is contaminated.

    ``n_hit`` words lie inside a run of ``window`` words that an item also has (or
    a whole shorter item); they contaminate a document if they are at least
    ``least_share`` of its words. ``items`` are the ids of those items, sorted as
    text. Null texts have no words. Rows of ``docs`` that share an id are found as
    one document, whose words and hits are those of all its rows; so are rows without an id. Items without an id count as hits but
    aren't listed.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    phrases = written(benchmark_phrases(items, item_id, item_text, window), "benchmark-phrases")
    index = positional_index(own, phrases.select(F.explode("terms").alias("term")))
    matches = written(phrase_matches(own, index, phrases), "benchmark-matches")
    # Overlapping runs count each word once: a run adds what lies beyond the runs before it.
    earlier = Window.partitionBy("doc_id", "row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = matches.select("doc_id", "row", "start", (F.col("start") + F.col("n_terms")).alias("end")).distinct()
    hits = runs.select("doc_id", F.greatest(F.lit(0), F.col("end") - F.greatest(
        "start", F.coalesce(F.max("end").over(earlier), F.lit(0)))).alias("new")).groupBy("doc_id").agg(
            F.sum("new").alias("n_hit"))
    named = matches.select("doc_id", "phrase").distinct().join(
        phrases.select("phrase", "item_id"), "phrase").groupBy("doc_id").agg(
            F.array_sort(F.collect_set("item_id")).alias("items"))
    lengths = index.where("n_words is not null").groupBy("doc_id").agg(
        F.sum("n_words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    found = F.coalesce("items", F.array().cast("array<string>"))
    return join_on_id(join_on_id(lengths, hits, "doc_id", "doc_id", "left"), named, "doc_id", "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        found.alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share).cast("decimal(10,6)"))).alias(
            "contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """The rows of ``docs`` that no benchmark item contaminates, with the same columns."""
    bad = contamination(docs, items, doc_id, text, **options).where("contaminated").select("doc_id")
    return join_on_id(docs, bad, doc_id, "doc_id", "left_anti")
