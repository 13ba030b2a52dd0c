from ledgerflow.llm.html_layout import visible_text


def test_only_an_attribute_named_hidden_hides():
    for shown in ("class=hidden", "style=overflow:hidden", "data-style='display:none'", "title='a hidden b'", "hidden=until-found"):
        assert visible_text(f"<div {shown}>text</div>") == "text", shown
    for unseen in ("hidden", "class=a HIDDEN", "hidden=''", "id=a hidden=hidden", "style=display:none", "style='color:red; visibility : hidden'"):
        assert visible_text(f"<div {unseen}>text</div>seen") == "seen", unseen


def test_cells_outside_a_table_are_shown():
    assert visible_text("<table><tr><td>a</table><td>text</td>more") == "a\n\ntext\nmore"
    assert visible_text("<tr><td>a<td>b</tr><div hidden><td>c</div>d") == "a\nb\nd"


def test_formulas_and_drawings_are_shown():
    assert visible_text("let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math> be") == "let x=2 be"
    drawing = "<svg><title/><desc>no</desc><path d='M0'/><text>one</text><text><![CDATA[a>b]]></text><style>no</style></svg>"
    assert visible_text(f"<p>in {drawing} out") == "in\none\na>b\nout"
    assert visible_text("<svg/><title>no</title><![CDATA[no]]>a") == "a"


def test_tags_without_an_end_take_no_longer_than_others():
    """Made-up broken pages of a megabyte."""
    import time

    start = time.monotonic()
    n = 150_000
    assert visible_text("<p>one</p>" + "a <b c " * n).startswith("one\n\na <b c a <b c")
    assert "end" in visible_text('<a b="x ' * n + ">end")
    assert visible_text("<" + "a" * n * 7) == "<" + "a" * n * 7
    assert visible_text('<a title="never closed>text</a> <i>more</i>') == "text more"
    assert visible_text("if a <b then <b>bold</b>") == "if a bold"
    assert time.monotonic() - start < 20
