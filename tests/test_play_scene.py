"""Two speeches of a play with known statistics, as a folder of files and as a stream."""

from __future__ import annotations
from quillcount.plans.corpus_tables import top_lists
from quillcount.session import new_work_dir
from quillcount.streaming import corpus_job as job
from quillcount.streaming.sources import RECORD_SCHEMA, record_file_stream

# Two speeches from "A Midsummer Night's Dream", act I, scene 1, each in its speech markup.
THESEUS = """<THESEUS>\t<3%>
\tWhat say you, Hermia? be advis'd, fair maid.
\tTo you, your father should be as a god;
\tOne that compos'd your beauties, yea, and one
\tTo whom you are but as a form in wax
\tBy him imprinted, and within his power
\tTo leave the figure or disfigure it.
\tDemetrius is a worthy gentleman.
</THESEUS>"""
EGEUS = """<EGEUS>\t<2%>
\tFull of vexation come I, with complaint
\tAgainst my child, my daughter Hermia.
\tStand forth, Demetrius. My noble lord,
\tThis man hath my consent to marry her.
\tStand forth, Lysander: and, my gracious duke,
\tThis man hath bewitch'd the bosom of my child:
\tThou, thou, Lysander, thou hast given her rimes,
\tAnd interchang'd love-tokens with my child;
\tThou hast by moonlight at her window sung,
\tWith feigning voice, verses of feigning love;
\tAnd stol'n the impression of her fantasy
\tWith bracelets of thy hair, rings, gawds, conceits,
\tKnacks, trifles, nosegays, sweetmeats, messengers
\tOf strong prevailment in unharden'd youth;
\tWith cunning hast thou filch'd my daughter's heart;
\tTurn'd her obedience, which is due to me,
\tTo stubborn harshness. And, my gracious duke,
\tBe it so she will not here before your Grace
\tConsent to marry with Demetrius,
\tI beg the ancient privilege of Athens,
\tAs she is mine, I may dispose of her;
\tWhich shall be either to this gentleman,
\tOr to her death, according to our law
\tImmediately provided in that case.
</EGEUS>"""

LONGEST_PHRASES = [
    ("With bracelets of thy hair, rings, gawds, conceits,", 51),
    ("With cunning hast thou filch'd my daughter's heart;", 51),
    ("Knacks, trifles, nosegays, sweetmeats, messengers", 49),
    ("Thou, thou, Lysander, thou hast given her rimes,", 48),
    ("This man hath bewitch'd the bosom of my child:", 46),
]
LONGEST_WORDS = [("interchang'd", 12), ("immediately", 11), ("love-tokens", 11), ("prevailment", 11), ("daughter's", 10)]
COMMONEST_WORDS = [("to", 10), ("my", 9), ("of", 8), ("her", 7), ("and", 6)]


def _lists(tables):
    found = {}
    for row in top_lists(tables["phrase_size"], tables["word_count"], 5).orderBy("list", "rank").collect():
        found.setdefault(row.list, []).append((row.item, row.value))
    return found


def test_lines_sent_twice_double_the_counts(spark):
    folder = new_work_dir(spark, "scene-stream")
    lines = [*THESEUS.split("\n"), *EGEUS.split("\n")]

    def after_sending(first_offset, sent):
        rows = [(None, line.encode(), "plays", 0, first_offset + i, None, 0) for i, line in enumerate(sent)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/records")
        records = record_file_stream(spark, f"{folder}/records/*.parquet")
        job.start_corpus_stream(spark, records, "plays", f"{folder}/tables", f"{folder}/checkpoint", available_now=True).await_termination()
        return job.read_tables(spark, f"{folder}/tables")

    once = {"longest_phrases": LONGEST_PHRASES, "longest_words": LONGEST_WORDS, "common_words": COMMONEST_WORDS}
    assert _lists(after_sending(0, lines)) == once
    assert _lists(after_sending(100, lines)) == once | {"common_words": [(word, 2 * n) for word, n in COMMONEST_WORDS]}
    counts = after_sending(200, ["zebra to"])["word_count"]
    assert {r.word: r["count"] for r in counts.where("word in ('zebra', 'to')").collect()} == {"zebra": 1, "to": 21}
    assert counts.count() == 137
