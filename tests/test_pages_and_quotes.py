import datetime as dt


from fundlake.operators import quotes as Q
from fundlake.operators.analytics import capture_completeness, delisting_candidates, page_facts
from fundlake.sources import feeds as FD
from fundlake.sources.html import _TreeBuilder, parse_page, screener_table_rows, parse_pages

STOCK_HEAD = ["Papel", "Cotação", "P/L", "P/VP", "Liq.2meses"]
GOLDEN_ROWS = [
    ["aaaa3", "1.200,00", "8,00", "2,00", "1.234,56"],
    ["BBBB4", "10,00", "-5,00", "0,00", "-"],
    ["CCCC3", "0,00", "1,00", "1,00", "5,00"],
    ["DDDD3", "5,00", "1,00", "1,00", "0,00"],
    ["", "5,00", "1,00", "1,00", "5,00"],
    ["EEEE3", "4,00", "2,00", "1,00", "5,00"],
    ["EEEE3", "1.5", "3,00", "N/A", "5,00"],
    ["EEEE3", "-", "3,00", "1,00", "5,00"],
]


def table(head, rows, attrs=' id="resultado"', thead=True):
    th = "".join(f"<th>{h}</th>" for h in head)
    body = "".join("<tr>" + "".join(f"<td><span><a>{c}</a></span></td>" for c in r) + "</tr>\n" for r in rows)
    if thead:
        return f"<table{attrs}><thead><tr>{th}</tr></thead><tbody>{body}</tbody></table>"
    return f"<table{attrs}><tr>{th}</tr>{body}</table>"


def page(*tables):
    return "<html><body>" + "".join(tables) + "</body></html>"


def test_parse_variants():
    decoy = "<table class='menu'><tr><th>Menu</th></tr><tr><td>x</td></tr></table>"
    rows, err = parse_page(page(decoy, table(["Papel", "Cotação"], [["A", "1"], ["B"]])))
    assert err is None and rows == [{"papel": "A", "cotacao": "1"}]
    rows, err = parse_page(page(table(["Papel", "Cotação"], [["A", "1"]], attrs="", thead=False)))
    assert rows == [{"papel": "A", "cotacao": "1"}]
    # a repeated header row inside the body has no <td> and is skipped
    rep = table(["Papel"], [["A"]]).replace("</tbody>", "<tr><th>Papel</th></tr><tr><td>B</td></tr></tbody>")
    assert [r["papel"] for r in parse_page(page(rep))[0]] == ["A", "B"]
    assert parse_page(None) == ([], "no_html")
    assert parse_page("<html><h1>blocked</h1></html>") == ([], "no_table")
    assert parse_page("<table><tr><td>1</td></tr></table>") == ([], "no_header")
    # entities decode, fragments strip and join, a repeated header keeps its last cell
    rows, _ = parse_page("<table><tr><th>A</th><th>a</th></tr><tr><td> x &amp; <b> y </b></td><td>z</td></tr></table>")
    assert rows == [{"a": "z"}]
    rows, _ = parse_page("<table><tr><th>A</th></tr><tr><td> x &amp; <b> y </b><br></td></tr></table>")
    assert rows == [{"a": "x &y"}]


def landed_pages(spark, pages):
    return spark.createDataFrame(
        pages, "page_id long, kind string, capture_date date, fetched_at timestamp, url string, "
               "http_status int, html string")


def test_golden_stock_quotes(spark):
    day = dt.date(2026, 3, 2)
    t = dt.datetime(2026, 3, 2, 6, 0)
    html = page(table(STOCK_HEAD, GOLDEN_ROWS))
    pages = landed_pages(spark, [(1, "acoes", day, t, "u1", 200, html), (1, "acoes", day, t, "u1", 200, html),
                                 (2, "acoes", day, t, "u2", 503, None)])
    # made-up quote-list feed for the test
    feeds = spark.createDataFrame(
        [(1, day, t, 200, '{"stocks": [], "results": [{"stock": "", "symbol": "aaaa3", "name": "A"},'
                          ' {"stock": " ", "symbol": "BBBB4", "name": "B"}]}')],
        "feed_id long, capture_date date, fetched_at timestamp, http_status int, body string")
    names = FD.feed_names(feeds)
    assert [(r.ticker, r.name) for r in names.collect()] == [("AAAA3", "A")]
    rows = screener_table_rows(pages)
    assert rows.count() == len(GOLDEN_ROWS)
    stocks = {r.ticker: r for r in Q.stock_quotes(Q.kind_rows(pages, Q.STOCKS), names).collect()}
    assert set(stocks) == {"AAAA3", "BBBB4", "EEEE3"}
    a, b, e = stocks["AAAA3"], stocks["BBBB4"], stocks["EEEE3"]
    assert (a.price, a.eps, a.bvps, a.liquidity, a.name) == (1200.0, 150.0, 600.0, 1234.56, "A")
    assert (b.price, b.eps, b.bvps, b.liquidity, b.name) == (10.0, -2.0, None, None, None)
    assert (e.price, e.eps, e.bvps) == (15.0, 5.0, None)
    assert a.dividend_yield is None and a.growth is None and a.roe is None
    counts = Q.kept_and_discarded(Q.kind_rows(pages, Q.STOCKS), Q.STOCKS).collect()
    assert [(r.kept, r.discarded) for r in counts] == [(3, 3)]
    errors = parse_pages(pages).where("error is not null").collect()
    assert [(r.page_id, r.error) for r in errors] == [(2, "no_html")]


def test_each_page_gives_its_rows_once(spark):
    def html(*tickers):
        return page(table(["Papel"], [[t] for t in tickers]))

    day, t = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 6, 0)
    # Made-up landings: pages that came many times, two versions under one id, and pages without rows or without an id.
    landed = [(1, html("A", "B")), (2, html("C")), (1, html("A", "B")), (3, None), (3, None), (4, html()), (5, html("D")),
              (5, html("E", "F")), (None, html("G")), (None, html("G"))] + [(6, html("H"))] * 50
    pages = landed_pages(spark, [(i, "acoes", day, t, "u", 200, h) for i, h in landed]).repartition(7)
    found = {}
    for r in screener_table_rows(pages).orderBy("page_id", "row_pos").collect():
        found.setdefault(r.page_id, []).append((r.row_pos, r.cells["papel"]))
    assert found.pop(5) in ([(0, "D")], [(0, "E"), (1, "F")])
    assert found == {1: [(0, "A"), (1, "B")], 2: [(0, "C")], None: [(0, "G")], 6: [(0, "H")]}
    assert screener_table_rows(pages.limit(0)).collect() == []


def test_golden_fund_quotes(spark):
    day = dt.date(2026, 3, 2)
    t = dt.datetime(2026, 3, 2, 6, 0)
    head = ["Papel", "Segmento", "Cotação", "P/VP", "Liquidez"]
    rows = [[r[0], "Shoppings", r[1], r[3], r[4]] for r in GOLDEN_ROWS]
    pages = landed_pages(spark, [(1, "fiis", day, t, "u1", 200, page(table(head, rows)))])
    names = FD.feed_names(spark.createDataFrame([], "feed_id long, capture_date date, fetched_at timestamp, "
                                                    "http_status int, body string"))
    funds = {r.ticker: r for r in Q.fund_quotes(Q.kind_rows(pages, Q.FUNDS), names).collect()}
    assert set(funds) == {"AAAA3", "BBBB4", "EEEE3"}
    assert funds["AAAA3"].eps is None and funds["AAAA3"].bvps == 600.0 and funds["AAAA3"].segment == "Shoppings"


def test_later_page_wins_and_discard_keeps_earlier(spark):
    day = dt.date(2026, 3, 2)
    early, late = dt.datetime(2026, 3, 2, 6, 0), dt.datetime(2026, 3, 2, 18, 0)
    p1 = page(table(STOCK_HEAD, [["XPTO3", "10,00", "1,00", "1,00", "5,00"]]))
    p2 = page(table(STOCK_HEAD, [["XPTO3", "11,00", "1,00", "1,00", "5,00"]]))
    p3 = page(table(STOCK_HEAD, [["XPTO3", "0,00", "1,00", "1,00", "5,00"]]))
    pages = landed_pages(spark, [(5, "acoes", day, late, "u", 200, p2), (4, "acoes", day, early, "u", 200, p1),
                                 (6, "acoes", day, late, "u", 200, p3)])
    names = FD.feed_names(spark.createDataFrame([], "feed_id long, capture_date date, fetched_at timestamp, "
                                                    "http_status int, body string"))
    got = Q.stock_quotes(Q.kind_rows(pages, Q.STOCKS), names).collect()
    assert [(r.ticker, r.price) for r in got] == [("XPTO3", 11.0)]


def test_feed_errors(spark):
    day = dt.date(2026, 3, 2)
    t = dt.datetime(2026, 3, 2, 6, 0)
    # made-up feed bodies for the test
    feeds = spark.createDataFrame([
        (1, day, t, 429, '{"error": true}'),
        (2, day, t, 200, '{"stocks": [{"stock": "AB'),
        (3, day, t, 200, '{"stocks": [{"stock": " ", "name": "x"}]}'),
        (4, day, t, 200, '{"stocks": [{"stock": "ab3", "name": "Ab"}]}'),
        (5, day, t, 200, None),
        (6, day, t, 200, '[1, 2]'),
    ], "feed_id long, capture_date date, fetched_at timestamp, http_status int, body string")
    got = {r.feed_id: r.reason for r in FD.feed_errors(feeds).collect()}
    assert got == {1: "http", 2: "bad_json", 3: "no_items", 5: "bad_json", 6: "bad_json"}


def test_stocks_shown_but_never_tradable(spark):
    days = [dt.date(2026, 3, d) for d in (2, 3, 4)]
    shown = spark.createDataFrame(
        [(days[0], "OLDD3", False), (days[1], "GONE3", False), (days[2], "GONE3", False), (days[2], "GONE3", False),
         (days[1], "LIVE3", False), (days[2], "LIVE3", True), (days[2], "", False)],
        "capture_date date, ticker string, tradable boolean")
    assert [tuple(r) for r in delisting_candidates(shown, 2).collect()] == [("GONE3", 2)]


def test_completeness_counts_copies_and_empty_pages_once(spark):
    day, t = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 6, 0)
    html = page(table(STOCK_HEAD, GOLDEN_ROWS))
    pages = landed_pages(spark, [(1, "acoes", day, t, "u1", 200, html), (1, "acoes", day, t, "u1", 200, html),
                                 (2, "acoes", day, t + dt.timedelta(days=1), "u1", 200, page(table(STOCK_HEAD, []))),
                                 (3, "acoes", day, t, "u2", 503, None)])
    (r,) = capture_completeness(page_facts(parse_pages(pages))).collect()
    assert (r.pages, r.urls, r.failed, r.refetched, r.rows, r.tickers, r.late) == (3, 2, 1, 1, 8, 5, 1)


def test_plain_rows_are_read_whole(monkeypatch):
    started = []
    start = _TreeBuilder.handle_starttag
    monkeypatch.setattr(_TreeBuilder, "handle_starttag", lambda self, tag, attrs: (started.append(tag), start(self, tag, attrs))[1])
    rows, _ = parse_page(page(table(["Papel", "Nome"], [[f"AAAA{k}", " A &amp; B "] for k in range(1000)])))
    assert rows == [{"papel": f"AAAA{k}", "nome": "A & B"} for k in range(1000)]
    assert len(started) < 1100


def test_rows_in_comments_scripts_and_open_attributes():
    head, row = "<table><tr><th>A</th></tr>", "<tr><td>1</td></tr>"
    one = [{"a": "1"}]
    assert parse_page(f"{head}<!-- {row} -->{row}</table>")[0] == one
    assert parse_page(f"{head}<script>'{row}'</script>{row}</table>")[0] == one
    assert parse_page(f'{head}<p title="{row}">{row}</table>')[0] == one
    # The quote opened before the first row ends in the second one.
    assert parse_page(f'{head}<p title="{row}<tr><td class="x">2</td></tr>{row}</table>')[0] == one
    # A row that is never closed holds the next one's cell too.
    assert parse_page(f"{head}<tr><td>0{row}</table>")[0] == one


def test_runs_of_plain_rows_are_found_at_once(monkeypatch):
    started = []
    start = _TreeBuilder.handle_starttag
    monkeypatch.setattr(_TreeBuilder, "handle_starttag", lambda self, tag, attrs: (started.append(tag), start(self, tag, attrs))[1])
    odd = "<tr><td>x<br></td><td> y <b> z</b></td></tr>"
    rows = "".join(f"<tr><td><a> AAAA{k}</a></td>\n<td>{k} <b>&lt; </b>1</td></tr>\n" for k in range(500))
    found, _ = parse_page(f"<table><tr><th>Papel</th><th>Nome</th></tr>{rows}{odd}{rows}</table>")
    plain = [{"papel": f"AAAA{k}", "nome": f"{k}<1"} for k in range(500)]
    assert found == [*plain, {"papel": "x", "nome": "yz"}, *plain]
    assert len(started) < 15


def test_only_the_cells_asked_for_leave_the_worker(spark):
    day, t = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 6, 0)
    pages = landed_pages(spark, [(1, "acoes", day, t, "u1", 200, page(table(["Papel", "P/L", "P/L", "ROE"], [["A", "1", "2,5", "3"], ["B"]]))),
                                 (2, "acoes", day, t, "u2", 200, page(table(["Papel"], []))), (3, "acoes", day, t, "u3", 503, None)])
    rows = lambda *a: [(r.page_id, r.row_pos, r.cells, r.error) for r in parse_pages(pages, *a).orderBy("page_id").collect()]
    rest = [(2, None, None, None), (3, None, None, "no_html")]
    assert rows() == [(1, 0, {"papel": "A", "p/l": "2,5", "roe": "3"}, None), *rest]
    assert rows(["p/l", "absent"]) == [(1, 0, {"p/l": "2,5"}, None), *rest]
    assert rows([]) == [(1, 0, {}, None), *rest]
    (row,) = Q.kind_rows(pages, Q.STOCKS, ["papel", "p/l"]).collect()
    assert (row.cells, row.numbers) == ({"papel": "A", "p/l": "2,5"}, {"papel": None, "p/l": 2.5})


def test_feeds_are_spread_before_they_are_read(spark, sf001):
    plan = FD.feed_items(spark.read.parquet(f"{sf001}/name_feeds.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "json" in above and "json" not in below
