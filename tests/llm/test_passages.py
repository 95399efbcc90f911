"""Repeated passages, boilerplate lines and benchmark questions, on small made-up texts and against plain Python."""

import random
import re
from collections import Counter

from tablegate.llm import contamination, line_spread, sentence_spans


def sentence_list(text):
    return re.findall(rb"[^\x20\x09-\x0D][^\n]*?(?:[.!?](?=[\x20\x09-\x0D]|$)|(?=[\x20\x09-\x0D]*(?:\n|$)))[\x20\x09-\x0D]*", text)


def slow_cleaning(rows, min_words):
    """Keeps the first of equal sentence runs of any length, by id and place."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        parts = sentence_list((text or "").encode())
        lead = len((text or "").encode()) - sum(map(len, parts))
        removed = set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = tuple(b"".join(parts[a:b]).lower().split())
                if len(run) >= min_words or b - a == len(parts):
                    if (run, len(run) < min_words) in seen:
                        removed |= set(range(a, b))
                    seen.add((run, len(run) < min_words))
        out[i] = ((text or "").encode()[:lead] + b"".join(p for j, p in enumerate(parts) if j not in removed)).decode(), len(removed)
    return out


def test_repeated_passages_equal_plain_search(spark):
    rng = random.Random(4)
    sentences = [" ".join(rng.choice(["an", "été", "of", "it", "so"]) + str(rng.randrange(30)) for _ in range(rng.randrange(1, 9))) + rng.choice(".!?") for _ in range(60)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "no end"), (4, "  lead. in.")]
    rows += [(i, rng.choice(["", " "]) + "".join(rng.choice(sentences) + rng.choice([" ", "\n", " \n\n", "  "]) for _ in range(rng.randrange(1, 60)))) for i in range(5, 60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row int")
    found = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.remove_repeated_passages(docs, 5).collect()}
    assert found == slow_cleaning(rows, 5)
    assert sum(n for _, n in found.values()) > 20


def test_passages_of_one_long_sentence_or_many_short_lines(spark):
    long = "One long sentence that names every single thing which the first page had to say about it."
    menu = "\n".join(["Home", "About us", "Our team", "Contact", "Press", "Jobs here", "Imprint", "Log in", "Help"])
    rows = [(1, f"Page one. {long} It ends."), (2, f"Page two says more. {long} Then it stops."), (3, f"Three.\n{menu}\nOwn text."), (4, f"Four.\n{menu}\nOther text.")]
    rows += [(5, "A short text."), (6, "A short  text."), (7, "A short text. It goes on."), (8, long)]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(rows) | {2: "Page two says more. Then it stops.", 4: "Four.\nOther text.", 6: "", 8: ""}


def test_boilerplate_lines(spark):
    shared, few = "All rights reserved by the owner.", "A line that only seven sites carry."
    rows = [(i, f"Own text of page {i} with enough words to stay.\n  {shared} \nshort\nMore of page {i}, which is also its own.", f"s{i}") for i in range(9)]
    rows += [(20 + i, f"Another page {i} that says something else.\n{few}\nAnd it goes on, number {i}.", f"s{i}") for i in range(7)]
    rows += [(40, shared, "s1"), (41, None, "s2"), (42, "", None), (None, f"No id, but some text before the line.\n{shared}", "s3")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, n_removed_lines int")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_spread.remove_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        cut = i is None or i < 9
        kept = "\n".join(x for x in (text or "").split("\n") if not cut or x.strip() != shared)
        assert found[i] == (kept, int(cut))


def test_boilerplate_with_other_line_ends(spark):
    footer = "All rights reserved by the owner."
    rows = [(i, f"Own text of page {i} with enough words to stay.{end}\n\t{footer}{end}\nMore of page {i}, which is its own.", f"s{i}") for i, end in enumerate(["", "\r"] * 5)]
    found = line_spread.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: "\n".join(x for x in t.split("\n") if footer not in x) for i, t, _ in rows}


def test_short_boilerplate_lines(spark):
    rows = [(i, f"This is the own text of page {i}, which says enough.\nLog in\n}}\n{'Yes.' if i < 12 else 'No'}", f"s{i % 9}") for i in range(45)]
    rows += [(100 + i, f"One text that has many copies, all but alike.\nIts end\n{i}", f"s{i % 9}") for i in range(45)]
    found = {r.doc_id: r.text for r in line_spread.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: text.replace("Log in\n", "") for i, text, _ in rows}


def test_short_pages_of_mostly_boilerplate(spark):
    footer = "All rights reserved by the owner, who may be reached by letter."
    copy = "A text that nine sites carry as it is.\nIt has two lines of its own."
    rows = [(i, f"Page {i}\n{footer}", f"s{i % 9}") for i in range(45)] + [(100 + i, f"{copy}\n{footer}", f"s{i}") for i in range(9)]
    found = {r.doc_id: r.text for r in line_spread.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: text.replace(f"\n{footer}", "") for i, text, _ in rows}


def test_estimates_near_the_threshold_are_counted(spark):
    lines = spark.createDataFrame([(line, f"site{s}") for line in range(40) for s in range(480 + line)], "line long, site string")
    assert sorted(r.line for r in line_spread.spread_lines(lines, 500).collect()) == list(range(20, 40))


QUESTION = "A farmer named Anna sells 12 apples and 30 pears to Bruno. If Bruno pays 5 dollars for each of them, how much does Anna earn from the apples and pears?"


def test_questions_with_other_parameters(spark):
    other = QUESTION.replace("Anna", "Carla").replace("Bruno", "Dmitri").replace("12", "1,400").replace("30", "7").replace("dollars", "euros")
    mixed = QUESTION.replace("Anna sells", "Carla sells")
    rows = [
        (1, f"Some text before. {QUESTION} And after."), (2, f"quiz: {other}"), (3, f"quiz: {mixed}"), (4, "A farmer sells apples and pears."), (5, None), (6, ""),
        (7, f"{other} {QUESTION}"), (None, QUESTION), (8, "ANNA SELLS ALL " * 300), (1, f"Some text before. {QUESTION} And after."),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(9, QUESTION), (10, "Too short."), (11, None)], "item_id long, text string")
    found = contamination.contaminated(docs, items).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == Counter({(i, 9): 1 for i in (1, 2, 3, 7, None)})
    kept = contamination.without_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 8]


def test_copies_with_any_one_word_changed(spark):
    asked = QUESTION.replace("5 dollars", "12 dollars")
    words = asked.split()
    others = {"12": "21", "30": "31", "Anna": "Carla", "Bruno": "Dmitri"}
    rows = [(i, " ".join([*words[:i], others.get(w, "other"), *words[i + 1 :]])) for i, w in enumerate(words)]
    unlike = asked.replace("Anna sells 12", "Carla sells 40").replace("If Bruno", "If Dmitri").replace("does Anna", "does Erika")
    docs = spark.createDataFrame([*rows, (100, unlike)], "doc_id long, text string")
    found = contamination.contaminated(docs, spark.createDataFrame([(1, asked)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(words)))


def test_missing_and_repeated_ids_take_no_clean_row_with_them(spark):
    rows = [(None, QUESTION), (None, "A clean text without an id."), (1, QUESTION), (1, "A clean text with a repeated id."), (1, None), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = contamination.without_contaminated(docs, spark.createDataFrame([(1, QUESTION)], "item_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if r[1] != QUESTION)


def test_names_that_begin_sentences_or_have_several_words(spark):
    first = "Anna has 12 red apples in a basket. Anna gives 5 of them to a friend. Anna then eats 2, so how many are left?"
    inside = "In the morning a baker called Anna sells 12 loaves of bread, and at noon Anna sells 5 more, so how many did Anna sell?"
    rows = [(1, first.replace("Anna", "Carla")), (2, first.replace("Anna", "Mary Ann")), (3, inside.replace("Anna", "Mary Ann")), (4, inside.replace("and at noon", "and then at noon"))]
    rows += [(5, first.lower().replace("12", "40"))]
    items = spark.createDataFrame([(1, first), (2, inside)], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 1)]


def test_short_questions_and_questions_full_of_numbers(spark):
    asked = ["What is 3 + 14 + 15 + 92 + 65 + 35 + 89 + 79?", "Who wrote the Iliad?"]
    rows = [(1, f"Sums. {asked[0]} Easy."), (2, "What is 4 + 15 + 16 + 93 + 66 + 36 + 90 + 80?"), (3, f"Quiz: {asked[1].lower()}"), (4, "Who wrote this? The Iliad is old.")]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in found) == [(1, 0, 1.0), (3, 1, 1.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert sentence_spans.remove_repeated_passages(docs).count() == 0
    assert line_spread.remove_boilerplate(docs).count() == 0
    assert contamination.contaminated(docs, items).count() == 0
