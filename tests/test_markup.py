"""Tags inside comments and scripts are not taken for elements of the page."""

from shelfprice.operators import extract

# A made-up page.
PAGE = """<html><head><title>Caf&eacute; &#38; t&eacute; | Tienda</title></head><body>
<!-- <script>{"Price": 99}</script> <img src="https://x.test/old.png" class="image"> -->
<script>var t = '<img src="https://x.test/script.png" class="image">'; var p = {"Price": 10};</script>
<img src="https://x.test/ids/real.png" class="image"></body></html>"""


def test_image_tags_are_read_from_left_to_right(spark):
    # Made-up tags: a '>' in a quoted value, a value that looks like an attribute, references in an address.
    main = "vtex-store-components-3-x-productImageTag--main"
    bodies = [
        f'<img alt="a > b" class="{main}" src="//x.test/ids/1.jpg">',
        f'<img data-x="a class={main}" src="http://x.test/no.jpg"><img class=\'{main} x\' SRC=http://x.test/ids/2.jpg?a&#38;b&amp;c&nope;>',
        f"<img class='{main}' data-src='http://x.test/ids/&ntilde;&#xF1;&#128512;.jpg' alt=x>",
    ]
    rows = [(i, 1, "https://x.test/cafe-12/p", 200, b) for i, b in enumerate(bodies)]
    found = extract.resolve_images(spark.createDataFrame(rows, "seq long, run_id long, url string, status int, body string"))
    assert [r.image_url for r in found.orderBy("seq").collect()] == [
        "https://x.test/ids/1.jpg", "http://x.test/ids/2.jpg?a&b&c&nope;", "http://x.test/ids/\u00f1\u00f1\U0001f600.jpg",
    ]


def test_comments_and_scripts(spark):
    pages = spark.createDataFrame(
        [(1, 1, "https://x.test/cafe-12/p", 200, PAGE)], "seq long, run_id long, url string, status int, body string"
    )
    lookups = spark.createDataFrame([], "run_id long, sku string, seq long, status int, body string")
    assert extract.extract_offers(pages).first().precio == 10.0
    [row] = extract.extract_details(pages, lookups).collect()
    assert (row.nombre, row.precio, row.imagen) == ("Caf\u00e9 & t\u00e9", 10.0, "https://x.test/ids/real.png")
