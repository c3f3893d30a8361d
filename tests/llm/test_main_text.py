import random

from mergelens.llm import html_blocks, main_text
from mergelens.llm.labelled_pages import labelled_page

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><div class="cookie-notice">We use
cookies.</div><article><h1>A&amp;B &lt;story&gt;</h1><p><b>First   words.<br><p>It goes<i>on</i> here,
and ends.</p><!-- no --><div class="ad">Buy now.</div><p>Last words.</article>
<section id="comments"><p>I liked this story a lot.</p></section><footer>&copy; 2024 Site</footer>"""


def test_blocks_of_broken_markup():
    texts = [b.text for b in html_blocks.leaf_blocks(PAGE)]
    assert texts == ["Home", "News", "We use cookies.", "A&B <story>", "First words.", "It goeson here, and ends.",
                     "Buy now.", "Last words.", "I liked this story a lot.", "© 2024 Site"]
    assert html_blocks.leaf_blocks("") == [] and html_blocks.leaf_blocks("<p></div>") == []


def texts(html):
    return [b.text for b in html_blocks.leaf_blocks(html)]


def test_only_block_elements_part_words():
    assert texts("<p>fac<big>t</big>s in<img src=a>side<script>x</script>, <ruby>kan<rt>ji</rt></ruby> my<x-y>thing</x-y>s") == [
        "facts inside, kanji mythings"]
    assert texts("<b>One<p>Two</b> more</p><a href=x>Three<div>Four</a> five</div>") == ["One", "Two more", "Three", "Four five"]


def test_items_without_end_tags_lie_side_by_side():
    blocks = html_blocks.leaf_blocks("<ul class=x><li>1<li>2<ol class=y><li>3<li>4</ol>5<li>6</ul><dl><dt>7<dd>8<dt>9</dl>"
                                     "<table><tr><td>10<td>11<tr><th>12</table>13")
    assert [b.text for b in blocks] == [str(i) for i in range(1, 14)]
    assert blocks[0].around == blocks[1].around == blocks[5].around == ("<ul>", "x", "<li>")
    assert blocks[3].nearest == ("<ol>", "y", "<li>") and blocks[12].around == ()
    many = html_blocks.leaf_blocks("<ul>" + "<li>item" * 100_000 + "<div class=a>deep" * 100_000)
    assert len(many) == 200_000 and many[-1].around == ("<ul>", "<li>", "<div>", "a")


def test_optional_tags_left_out():
    for html in ("<html><head><title>T</title><body><p>One<p>Two</body></html>", "<head><meta name=a><p>One<p>Two",
                 "<title>T</title><p>One<p>Two", "<html><head><title>T</title>One<p>Two</html>",
                 "<head><noscript><img src=a></noscript><style>b{}</style><script>c</script><h1>One</h1>Two",
                 "<head><template><div>T</div></template><title>T</title></head><body><head><p>One</p>Two",
                 "<head><title>T</title><a href=b>One</a><p>Two"):
        assert [b.text for b in html_blocks.leaf_blocks(html)] == ["One", "Two"], html


def test_held_out_pages(spark):
    field = main_text.train_field(spark.createDataFrame([(PAGE,)], "html string"))
    again = main_text.train_field(spark.createDataFrame([(PAGE,)], "html string"))
    assert again.weights == field.weights and (again.steps == field.steps).all()
    rng, right, total = random.Random(99), 0, 0
    for _ in range(300):
        html, labels = labelled_page(main_text.FILLER, rng)
        found = field.decode([main_text.features(b) for b in html_blocks.leaf_blocks(html)])
        right += sum(a == b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert right / total > 0.97
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (None, None, None, 6), (1, "u", "", 5)],
                                  "page_id long, url string, html string, text int")
    rows = main_text.extract_main_text(pages, field=field).collect()
    assert [r.text for r in rows] == ["A&B <story> First words. It goeson here, and ends. Last words.", "", ""]
    assert main_text.page_texts(pages.limit(0)).collect() == []
    plain = ("<body><article><h1>A story</h1><p>It begins with a sentence of ordinary length, as most do.</p></article>"
             "<footer>&copy; 2024 Site. All texts on this site belong to those who wrote them, with no link here.</footer>")
    blocks = html_blocks.leaf_blocks(plain)
    assert field.decode([main_text.features(b) for b in blocks]) == [True, True, False]


def test_viterbi_and_marginals_equal_enumeration():
    import itertools

    import numpy as np
    field = main_text.Field()
    field.weights = {"a": 0.7, "b": -1.1, "c": 0.2}
    field.steps = np.array([[0.5, -0.3], [-0.9, 0.8]])
    blocks = [["a"], ["b"], ["c", "b"], ["a", "c"], ["b"]]
    scores, total, chance, best = field.scores(blocks), 0.0, np.zeros(5), (-9e9, None)
    for labels in itertools.product([0, 1], repeat=5):
        value = np.dot(labels, scores) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))
        total, chance, best = total + np.exp(value), chance + np.exp(value) * np.array(labels), max(best, (value, labels))
    assert np.allclose(field.marginals(scores)[0], chance / total)
    assert field.decode(blocks) == [bool(x) for x in best[1]]
