import numpy as np

from verdant.llm.line_templates import drop_recurring_lines, find_templates

LINE = "all orders ship from the green house on weekdays only"
NOTE = "your plant number 4711 left our shop on day 12 of may"


def texts_after(docs, **options):
    return {r.doc_id: (r.text, r.dropped_lines) for r in drop_recurring_lines(docs, **options).collect()}


def test_only_the_first_document_keeps_a_recurring_line(documents):
    texts = [None, "", f"one\n{LINE}\ntwo", f"{LINE}\nthree\n{LINE}", LINE, "short line\nagain", "short line\n\nagain", f"{NOTE}", f"x\n{NOTE.replace('4711', '9')}"]
    got = texts_after(documents(texts, extra=("_doc", "line", "keeper")))
    assert got == {0: (None, 0), 1: ("", 0), 2: (texts[2], 0), 3: ("three", 2), 4: ("", 1), 5: (texts[5], 0), 6: (texts[6], 0), 7: (NOTE, 0), 8: ("x", 1)}


def test_more_documents_can_be_asked_for(documents):
    got = texts_after(documents([LINE, LINE, LINE, NOTE, NOTE]), min_docs=3)
    assert got == {0: (LINE, 0), 1: ("", 1), 2: ("", 1), 3: (NOTE, 0), 4: (NOTE, 0)}


def test_lines_of_one_document_and_different_lines_stay(documents):
    other = "all orders ship later because each seed needs its own box"
    texts = [f"{LINE}\n{LINE}\n{LINE}", other]
    assert texts_after(documents(texts)) == {0: (texts[0], 0), 1: (other, 0)}


def test_lines_that_differ_in_words_need_more_documents(documents):
    texts = [f"in the last quarter our revenue {x} by about one percent" for x in ("rose", "fell", "shrank", "grew", "soared")]
    assert texts_after(documents(texts[:4])) == {i: (t, 0) for i, t in enumerate(texts[:4])}
    assert texts_after(documents(texts)) == {0: (texts[0], 0), **{i: ("", 1) for i in range(1, 5)}}


def test_rows_of_different_figures_stay(documents):
    rows = ["12 40 7 98 3 51 66 20", "81 5 33 19 74 2 60 47", "price 10 20 30 40 50 60 70", "price 11 21 31 41 51 61 71"]
    assert texts_after(documents([*rows, rows[0]])) == {**{i: (r, 0) for i, r in enumerate(rows)}, 4: ("", 1)}


def test_passages_are_found_inside_lines_and_across_breaks(documents):
    """Words are made up for the test."""
    pick = np.random.default_rng(4)

    def words(n):
        return [f"w{''.join(pick.choice(list('abcdefgh'), 6))}" for _ in range(n)]

    texts, shared = [], []
    for _ in range(40):
        shared.append(words(50))
        texts.append(" ".join(words(23) + shared[-1] + words(31)))
        own = words(17), words(12)
        texts.append(" ".join(own[0]) + " " + "\n".join(" ".join(shared[-1][i : i + 5]) for i in range(0, 50, 5)) + " é " + " ".join(own[1]))
    got = texts_after(documents(texts))
    for i, passage in enumerate(shared):
        assert got[2 * i] == (texts[2 * i], 0)
        before, left = texts[2 * i + 1].split(), got[2 * i + 1][0].split()
        assert len(left) <= len(before) - 16 and set(before) - set(left) <= set(passage)


def test_differing_places_become_fields():
    lines = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 7], [1, 2, 3, 4, 5, 8], [1, 9, 9, 9, 9, 6]], dtype=np.uint8)
    assert find_templates(lines).tolist() == [0, 0, 0, 3]


def test_empty_table(documents):
    assert drop_recurring_lines(documents([])).count() == 0
