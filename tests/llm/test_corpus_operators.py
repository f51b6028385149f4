"""Operators that compare texts with each other, against exhaustive plain-Python versions."""

from __future__ import annotations

import collections
import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from skilltide.llm import line_dedup, ngram_join, page_diff, template_match

ODD_ROWS = [(900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a B"), (None, "no id"), (None, "no id")]


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_ngram_groups_are_exact(spark, size, percent):
    rng = random.Random(size)
    base = [" ".join(rng.choices("abcdefghij", k=rng.choice([1, 3, 4, 5, 9, 30, 60, 150]))) for _ in range(20)]
    rows = []
    for i in range(300):
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            words[rng.randrange(len(words))] = f"z{rng.randint(0, 30)}"
        rows.append((i, " ".join(words)))
    rows += ODD_ROWS
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    ]
    for _ in range(len(group)):
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = ngram_join.ngram_groups(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets
    }


def test_linked_sizes_lie_in_one_band_or_two_that_touch():
    bands = ngram_join.size_bands(85, 5000)
    band = lambda n: next(i for i, b in enumerate(bands) if n <= b)
    assert all(band(100 * n // 85) - band(n) in (0, 1) for n in range(1, 4000))


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a == b or a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def test_repeated_lines_go_and_the_earliest_stays(spark):
    rng = random.Random(5)
    letters = "abé日 😀"
    base = ["".join(rng.choices(letters, k=rng.choice([3, 19, 20, 21, 31, 32, 47, 48, 64, 100]))) for _ in range(30)]

    def edited(line):
        line = list(line)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(line))
            line[i : i + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
        return "".join(line) or "x"

    rows = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randint(1, 6)))) for i in range(120)]
    rows += [(900, None), (901, ""), (902, "\n\n")]
    seen, want = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or not any(one_edit_apart(line, s) for s in seen):
                kept.append(line)
            if len(line) >= 20:
                seen.append(line)
        want[i] = None if text is None else "\n".join(kept)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df).collect()} == want
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_changed_numbers_and_names_are_still_leaks(spark):
    item = "Tom has 3 apples and Ana has 5 apples. How many apples do Tom and Ana have together after 7 days?"
    items = [(1, item), (2, "What is the capital"), (3, None), (4, "a b"), (5, ""), (1, item)]
    # Made-up documents: a consistent change of values, an inconsistent one, and clean ones.
    docs = [
        (1, "well " + item.replace("Tom", "Bob").replace("Ana", "Eva").replace("3", "12").replace("days", "weeks") + " and more"),
        (2, item.replace("do Tom and Ana", "do Max and Kim")),
        (3, "Tom has 3 apples and 7 pears"),
        (4, "Well. What is the capital of it"),
        (5, None),
        (6, ""),
        (7, item),
        (7, item),
    ]
    found = template_match.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (4, 2), (7, 1)]


def test_each_occurrence_of_a_template_counts_alone(spark):
    story = "Tom has 3 apples and Ana has 5 apples. How many apples do Tom and Ana have together after 7 days?"
    train = (
        "A train leaves the old station with {} people on board and stops in a small town, where {} people leave "
        "the train and {} others get in. How many people are then on the train when it goes on to the next town?"
    )
    items = [(1, "What is the capital of France?"), (2, story), (3, train.format(40, 12, 9))]
    # Made-up documents that hold a template more than once, with other values each time.
    other = story.replace("Tom", "Bob").replace("Ana", "Eva").replace("3", "12").replace("5", "9")
    mixed = story.replace("do Tom and Ana", "do Max and Kim")
    docs = [
        (1, "What is the capital of France? What is the capital of Spain?"),
        (2, f"{other} {story}"),
        (3, train.format(50, "15 tired", 8) + " " + train.format(60, "17 tired", 7)),
        (4, f"{mixed} {mixed.replace('Tom', 'Jim')}"),
        (None, "What is the capital of Peru?"),
        (None, "What is the capital of Chad?"),
    ]
    found = template_match.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = collections.Counter((r.doc_id, r.item_id) for r in found.collect())
    assert pairs == {(1, 1): 1, (2, 2): 1, (3, 3): 1, (None, 1): 1}


def test_number_words_and_longer_names_may_change(spark):
    item = "If Tom has five red apples and gives three of them to a friend, how many red apples are left?"
    # Made-up documents: the same question with other values, and one about something else.
    docs = [
        (1, item.replace("five", "six").replace("three", "twenty-two")),
        (2, item.replace("Tom", "Mary Ann")),
        (3, item.replace("Tom", "Mary Ann Lee").replace("five", "12")),
        (4, "If Tom has five old books and sells three of them at the market, who buys the books that are left?"),
    ]
    found = template_match.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3]


def test_items_of_few_plain_words_are_found_word_for_word(spark):
    long = "Tom 3 Ana 4 Max 5 Kim 6 Bob 7"
    items = [(1, "Solve 3x + 5 = 20"), (2, "Who Wrote War And Peace"), (3, "Define entropy."), (4, long), (5, "?!")]
    # Made-up documents: exact copies, one in another case, and the same with other values.
    docs = [
        (1, "Task: solve 3x + 5 = 20."),
        (2, "Quiz. Who wrote War and Peace?"),
        (3, "Now define entropy in a word"),
        (4, f"Scores {long} end"),
        (5, "Solve 4x + 5 = 20. Who wrote Pride and Prejudice? Define energy. Tom 1 Ana 2 Max 3 Kim 4 Bob 5 ?!"),
    ]
    found = template_match.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id, r.consistency) for r in found.collect()) == [(i, i, 1.0) for i in range(1, 5)]


def test_main_text_drops_what_neighbours_share(spark):
    # Made-up pages of one site, without telling markup, and one with it.
    page = "<body><div>Site &amp; Co</div><div>Menu</div><p>{}<br>text.</p><p class='notice'>Cookies</p><div>Bye</div>"
    article = "<nav>Menu</nav><article><h1>T</h1><p>Same<p>Same</article><footer>Bye</footer><script>x</script>"
    rows = [(i, f"http://a.org/x/{i}", page.format(f"Number {i}")) for i in range(5)]
    rows += [(10, "http://b.org/1", article), (11, "http://b.org/2", article), (12, None, None), (13, "x", ""), (13, "x", "")]
    found = page_diff.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        *((i, f"Number {i} text.") for i in range(5)),
        *((i, "T\n\nSame\n\nSame") for i in (10, 11)),
        *((i, "") for i in (12, 13, 13)),
    ]


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up pages without telling markup: stored twice, crawled again with a small change, printed.
    story = "".join(f"<p>Part {{0}}.{i} of a story that is told at some length.</p>" for i in range(20))
    page = "<body><div>Site</div><div>Menu</div>" + story + "<div>{1}</div><div>Bye</div>"
    told = lambda i: [f"Part {i}.{k} of a story that is told at some length." for k in range(20)]
    rows = [(f"http://a.org/{i}?v={v}", page.format(i, f"Seen {v if i == 2 else 0}")) for i in (1, 2, 3) for v in range(30)]
    rows += [("http://a.org/3/print", f"<body>{story.format(3)}"), ("http://b.org/1?a", page.format(1, "x")), ("http://b.org/1?b", page.format(1, "x"))]
    found = {r.url: r.text.split("\n\n") for r in page_diff.main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert len(found) == len(rows)
    for url, _ in rows:
        lone = url.startswith("http://b.org")
        text = [line for line in found[url] if not line.startswith("Seen")]
        assert text == (["Site", "Menu", *told(1), "x", "Bye"] if lone else told(url[13])), url


@pytest.mark.parametrize(
    "around",
    [
        "<div class='page has-sidebar'>{}</div>",
        "<form id='page'>{}</form>",
        "<div class='widget'><form class='form'>{}</form></div>",
        "<main class='with-menu'><div id='comment'>{}</div></main>",
    ],
)
def test_an_article_counts_whatever_is_around_it(around):
    inner = "<nav>Menu</nav><article><p>Told<div class='share'>Share</div></article>"
    inner += "<aside><article>Teaser</article></aside><div class='related'><article>More</article></div>"
    blocks = page_diff.text_blocks(f"<body>{around.format(inner)}")
    assert [text for text, where, _ in blocks if where == page_diff.ARTICLE] == ["Told"]


def test_a_form_around_a_page_without_an_article_leaves_its_text():
    (block,) = page_diff.text_blocks("<body><form id='page'><p>Told</p></form>")
    assert block[:2] == ("Told", page_diff.OPEN)


def test_shared_lines_form_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (rng.choices(range(rng.choice([3, 12])), k=rng.randint(0, 12)) for _ in range(2))
        length = collections.defaultdict(int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            length[i, j] = length[i - 1, j - 1] + 1 if a[i] == b[j] else max(length[i - 1, j], length[i, j - 1])
        found = page_diff.shared_lines(a, b)
        assert len(found) == length[len(a) - 1, len(b) - 1]
        rest = iter(b)
        assert found == sorted(set(found)) and all(a[i] in rest for i in found)


def test_ids_made_from_headings_are_no_furniture():
    page = """<article><h2 id="related-work">Related work</h2><section id="search-and-sorting"><p>Told</p></section>
    <section id="search"><p>More</p></section><div class="comment-list">Reader</div><div class="ad slot-1">Buy</div></article>"""
    kept = [text for text, where, _ in page_diff.text_blocks(page) if where == page_diff.ARTICLE]
    assert kept == ["Related work", "Told", "More"]


def test_places_around_an_article_are_compared_with_the_neighbour(spark):
    # Made-up pages whose menus and adverts have no telling names and other words on each page.
    page = "<body><div class='x1'><p>Go {0}</p></div><article><p>Story {0}<p>Shared</article><div class='x2'>Buy {0}</div>"
    rows = [(f"http://a.org/{i}", page.format(i), i) for i in range(6)]
    df = spark.createDataFrame(rows, "url string, html string, _row long")
    found = {r["_row"]: r["text"] for r in page_diff.main_text(df).collect()}
    assert found == {i: f"Story {i}\n\nShared" for i in range(6)}


@pytest.mark.parametrize("piece", ["<a ", "<a '", '<a "', "<!", "<div>", "</p", "<div></section>", "<section><div></section>", "<p>x"])
def test_long_broken_pages_take_time_in_proportion(piece):
    times = []
    for n in (20_000, 200_000):
        start = time.process_time()
        page_diff.line_keys(page_diff.text_blocks(piece * n))
        times.append(time.process_time() - start)
    assert times[1] < 40 * times[0] + 0.5
