"""Language, quality and page extraction."""

from __future__ import annotations

import math
import random
import time
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from glassbox.llm import language, pages, quality
from glassbox.llm.frames import read_corpus

from .rows import documents, empty


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_text_measures_match_plain_counting(spark, tiny):
    docs = read_corpus(spark, tiny, "documents").select("doc_id", "text").unionByName(documents(spark).select(F.col("doc_id") + 10**6, "text").toDF("doc_id", "text"))
    made = spark.createDataFrame([(-1, "a b c d e f g h i " * 3 + "x y z\n\nx y\n x y\nx y"), (-2, "r " * 50)], "doc_id bigint, text string")
    docs = docs.unionByName(made)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted((str(r.doc_id), *(r[n] for n in names)) for r in quality.measure_texts(docs).collect())
    assert got == sorted((str(r.doc_id), *measures(r.text)) for r in docs.collect())


def test_learned_rules_find_junk_and_spare_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_corpus(spark, folder, "labels")
    trained, tested = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    judged = quality.judge_quality(read_corpus(spark, folder, "documents"), trained).where("not base_failed")
    right = judged.join(tested, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    shares = {r.quality: r.kept for r in right.collect()}
    assert shares[1] > 0.995 and shares[0] < 0.1


def test_quality_without_labels_and_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = quality.judge_quality(documents(spark), none)
    assert judged.where("kept = base_failed").count() == 0 and judged.count() == documents(spark).count()
    assert quality.judge_quality(empty(spark), none).count() == 0


def test_languages_on_held_out_documents(spark, small):
    docs = read_corpus(spark, small, "documents")
    known = language.predict_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_unseen_words_back_off_to_letter_groups():
    words = language.LogFrequencies((-9.0, -9.0), {"der": ((0, 8.0),), "the": ((1, 8.0),)})
    grams = language.LogFrequencies((-5.0, -5.0), {"ung": ((0, 4.0),), "ing": ((1, 4.0),)})
    model = language.LanguageModel(["de", "en"], words, grams)
    assert model.predict(["der", "xxing", "the Zeitung", "12 !", None])[0] == ["de", "en", "en", "und", "und"]


def test_letter_groups_come_from_words_of_any_length(spark):
    """Made-up phrases without spaces, in two languages with letters of their own."""
    draw = random.Random(4)
    phrase = lambda letters, size: "".join(draw.choices(letters, k=size))
    rows = [(phrase(letters, size), lang) for lang, letters in (("x", "กขคงจ"), ("y", "ฉชซญฐ")) for size in (34, 35, 70, 71, 72, 200) for _ in range(5)]
    model = language.train_language_model(spark.createDataFrame([r for r in rows if len(r[0]) > 40], "text string, lang string"))
    assert model.predict(["กขค", "ฉชซ"])[0] == ["x", "y"]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    counts = Counter()
    for text, _ in rows:
        padded = f"^{text}$"
        counts.update(padded[i : i + n] for i in range(len(padded) - 1) for n in range(1, 6) if i + n <= len(padded))
    assert set(model.grams.above) == {g for g, n in counts.items() if n >= 5}


def test_every_language_has_words_of_its_own(spark):
    """Made-up languages: a small one keeps its most frequent words beside a large one,
    and every score is the log of a smoothed share."""
    rows = [(" ".join(f"big{chr(97 + i)}" for i in range(20)), "large"), ("biga bigb bigc " * 50, "large"), ("tiny wee " * 3 + "biga", "small")]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), words_per_language=3)
    assert set(model.words.above) == {"biga", "bigb", "bigc", "tiny", "wee"}
    counts = {"large": {"biga": 51, "bigb": 51, "bigc": 51}, "small": {"tiny": 3, "wee": 3, "biga": 1}}
    for word in model.words.above:
        shares = [(counts[lang].get(word, 0) + 0.5) / (sum(counts[lang].values()) + 6) for lang in ("large", "small")]
        assert model.word_score(word) == pytest.approx([math.log(share) for share in shares])


def test_language_of_odd_rows(spark):
    got = language.predict_languages(documents(spark)).collect()
    assert len(got) == documents(spark).count()
    assert {r.lang_pred for r in got if r.doc_id in (0, 1, 2)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    assert language.predict_languages(empty(spark)).count() == 0
    assert language.keep_identified(documents(spark)).columns == documents(spark).columns


def test_every_text_with_letters_is_kept(spark):
    rows = [(i, "taxi radio", f"l{i % 4}") for i in range(40)] + [(50, "12 !", "l1"), (51, None, "l2"), (52, "ok", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for table in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r.doc_id for r in language.keep_identified(table).collect()) == [*range(40), 52]


PAGE = """<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head>
<body class="home"><header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu{0}</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title {0}</h1><p>First <b>bo</b>ld &amp; caf&eacute;<br>line &lt;x&gt; {0}<p>a < b
 and more<div class=x9>Subscribe for news</div><form><input><label>Mail</label></form><p>Shared words.</p></article>
<aside>Also read</aside><section id="comments"><p>Nice post {0}</p></section><footer>&copy; 2024</footer></body></html>"""


def test_article_without_frame_and_site_template(spark):
    rows = [(i, "https://a.example.org/p", PAGE.format(i)) for i in range(12)]
    rows += [(90, None, None), (91, "x", ""), (92, "http://b.example.org", "<p>Only <i>this</i></p><!-- no -->"), (93, "http://b.example.org", "<article><p>cut &am"), (94, "", "plain & text <")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(12):
        text = f"Title {i} First bold & café line <x> {i} a < b and more Shared words."
        assert got[i] == (text, len(text))
    assert [got[i][0] for i in (90, 91, 92, 93, 94)] == ["", "", "Only this", "cut &am", "plain & text <"]


def test_copied_pages_keep_their_text(spark):
    rows = [(i, "https://a.example.org/p", "<body><div><p>The same story</p></div></body>") for i in range(20)]
    got = pages.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.text for r in got.collect()} == {"The same story"}


def test_layout_names_do_not_hide_the_article():
    """Made-up pages whose outer elements are named after the parts beside the article."""
    story = "<article class='post comments-open'><h1>Head</h1><p>Story</p></article>"
    for page in (
        f"<html class='has-sidebar'><body class='sidebar has-sidebar'>{story}</body></html>",
        f"<body><div class='nav-below-header'>{story}</div></body>",
        f"<body><div id='widget'><main class='search'>{story}</main></div></body>",
        "<body><article class='share'><h1>Head</h1><p>Story</p></article></body>",
        "<body class='footer-widgets'><div class='has-sidebar'><h1>Head</h1><p>Story</p></div><div class='sidebar-area'>Side</div></body>",
        f"<body>{story}<div id='comments' class='comments-area'><article class='comment-body'>Nice</article></div></body>",
        f"<body><aside><article>Teaser</article></aside><div class='menu'>{story}</div><div class='related-posts'><article>More</article></div></body>",
        "<body><article><h1>Head</h1><p>Story</p><div class='comments'><article>Nice</article></div><div class='ad-1'>Buy</div></article></body>",
    ):
        assert pages.main_text(page) == "Head Story", page


def test_only_hidden_elements_are_left_out():
    shown = ["style='overflow:hidden'", 'title="The hidden valley"', "data-x=hidden", "aria-hidden=false", "alt='class=menu'", "style='--display:none-x'", "class=hidden-gems"]
    for attributes in shown:
        assert pages.main_text(f"<body><div {attributes}><article>A <a {attributes}>story</a></article></div></body>") == "A story", attributes
    for attributes in ("hidden", "HIDDEN=''", "class=x hidden", "style='color:red; display : none'", 'style="visibility:hidden"', "style=display:none"):
        assert pages.main_text(f"<article>A <span {attributes}>secret </span>story</article>") == "A story", attributes


def test_content_is_kept_wherever_the_markup_puts_it():
    """Made-up pages whose article sits in a form, has sections with telling names, or
    has a site header and other articles beside it."""
    for page in (
        "<body><form id=aspnet><nav>Menu</nav><article>Head <p>Story</article></form></body>",
        "<body><form><div>Head</div><p>Story</p><form><input><b>Mail</b></form></form></body>",
        "<article>Head<section class='social'>Story</section></article>",
        "<article>Head<div class='notice'>Story</div><div class='social share'><a href=/x>Post this</a> now</div></article>",
        "<body><header>Site name</header><h1>Head</h1><p>Story</p></body>",
        "<body><header>Site</header><article><header><h1>Head</h1></header><p>Story</p></article></body>",
        "<body><article>Head Story</article><div class='discussion'><article>Nice</article></div></body>",
        "<body><article>More</article><article>Head Story</article><article>Other</article></body>",
    ):
        assert pages.main_text(page) == "Head Story", page


def test_made_up_sites_give_back_their_stories():
    """Pages built from parts whose place is known: the story's blocks, in order, are all
    that should be left."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdé&<", k=draw.randint(1, 7)))
    write = lambda text: text.replace("&", draw.choice(["&amp;", "&#38;"])).replace("<", "&lt;")
    for _ in range(400):
        blocks = [" ".join(word() for _ in range(draw.randint(3, 12))) for _ in range(draw.randint(4, 9))]
        frames = ["<p>{}</p>", "<p>{}", "<div>{}</div>", "<section class='notice'>{}</section>", "<blockquote><p>{}</blockquote>", "<ul><li>{}</ul>", "<h2>{}</h2>"]  # a notice inside the article is the article's own
        junk = ["<nav>x y</nav>", "<script>if (a<b) '</p>'</script>", "<form>Mail <input></form>", "<aside>See also</aside>", "<div class='ad'>Buy</div>", "<!-- <p>no -->", "<footer>End</footer>", "<i hidden>no</i>", "</b></div></ul>"[:4]]
        story = "".join(draw.choice(frames).format(write(b).replace(" ", draw.choice([" ", "\n ", " <b>", "</b> "]))) + draw.choice(["", *junk]) for b in blocks)
        holder = draw.choice(["<article>{}</article>", "<form><article>{}</article></form>", "<main class=sidebar><article class=menu>{}</article></main>", "<div class=has-menu><article>{}</article></div>"])
        page = f"<body>{''.join(draw.sample(junk, 3))}<header>Site</header>{holder.format(story)}<div id=comments><article>No</article></div></body>"
        assert pages.main_text(page) == " ".join(" ".join(b.split()) for b in blocks), page


def test_parsing_takes_time_in_proportion():
    """Made-up pages of unmatched tags; before long, quadratic steps would take minutes."""
    start = time.process_time()
    for page in ("<div>" * 9 + "</b></i></span>" * 100_000, "<div><article>x" * 50_000, "<i><p>" + "<b>" * 50_000 + "</i>" * 50_000):
        pages.main_text(page)
    assert time.process_time() - start < 30


def test_copies_weigh_as_one_page(spark):
    """A made-up site: one story under many addresses, and others with the same box."""
    page = "<body><nav>{0}</nav><article><h1>Head {1}</h1><div>Story {1}</div><section>Box</section></article></body>"
    rows = [(i, "https://a.example.org/p", page.format(i, max(0, i - 20))) for i in range(30)]
    got = pages.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "Head {0} Story {0}".format(max(0, i - 20)) for i in range(30)}


def test_boxes_of_a_large_site_go_and_versions_of_a_story_stay(spark):
    """A made-up site: a quarter of the stories have a box, another quarter one body."""
    box, body = "<div>Read our other stories</div>", "<div>The same long body of a story in many versions</div>"
    parts = [(f"<p>Some longer text about number {i}</p>{box}", body, "<p>Text</p>", "<p>More</p>")[i % 4] for i in range(480)]
    rows = [(i, "https://a.example.org/p", f"<article><h1>Head {i}</h1>{part}</article>") for i, part in enumerate(parts)]
    got = {r.page_id: r.text for r in pages.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[4] == "Head 4 Some longer text about number 4"
    assert got[5] == "Head 5 The same long body of a story in many versions"


def test_no_pages(spark):
    assert pages.extract_articles(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
