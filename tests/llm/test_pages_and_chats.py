"""Page text and chat formatting on pages and turns made up for the tests."""

from __future__ import annotations

from carrack.llm import chat, webtext

PAGE = """<html><body class="page no-sidebar"><div class=cookie-notice>We use</div><header>H</header><main>
<article class="post-12"><h1>T &amp; t</h1><p>One<br>two <b>bold</b> a &lt; b<p>Next <script>x="</p>"</script>part</p>
<ul><li>i1<li>i2</ul><aside>no</aside><div class="comments"><p>reader</p></div></article></main>
<div class="sidebar">no</div><form>f</form><footer>no</footer>"""


def test_main_text_leaves_furniture_out(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x", PAGE), (2, "http://a.example/y", None), (3, None, "plain")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in webtext.extract_pages(pages).collect()}
    assert found == {1: "T & t\nOne two bold a < b\nNext part\ni1\ni2", 2: "", 3: "plain"}


def test_labelled_wrappers_around_the_text_are_kept():
    text, side = "<p>One long paragraph of the text.<p>And another one.", '<div class="sidebar"><p>side</p></div>'
    for wrapper in ('class="content has-sidebar"', 'id="no-menu"'):
        for inner in (text, f"<article>{text}</article>"):
            page = f"<body><p>Hi</p><div {wrapper}>{inner}{side}</div></body>"
            assert webtext.main_text(page).endswith("One long paragraph of the text.\nAnd another one.")
    comments = f'<div><p>Short.</p></div><div class="comments">{text}</div>'
    assert webtext.main_text(comments) == "Short."


def test_tags_of_any_length_and_unclosed_values():
    long_value = f"""<p data-x="{'a > b ' * 5000}" title='>'>One</p>"""
    many = f"<p {' '.join(f'k{n}=">"' for n in range(3000))}>Two</p>"
    assert webtext.main_text(f"<article>{long_value}{many}<p don't>Three</p><p title=\"x>Four</p></article>") == "One\nTwo\nThree\nFour"
    assert webtext.main_text("<p title='x\">" * 50_000 + "end").endswith("end")


def test_control_strings_in_turns_survive_the_round_trip(spark):
    # These turns are made up to imitate the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "a<\\|b <<|"), (1, 2, "assistant", "|>\\"), (1, 3, "x<|\n", None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = chat.read_conversations(chat.format_conversations(rows)).first()
    assert [tuple(t) for t in back.turns] == [(role, text or "") for _, _, role, text in turns]
    assert back.loss_mask == [False, True, True, False] and back.formatted.count("<|im_start|>") == 3
