from panelspark.llm import url_filter as U


def test_names_are_split_into_known_words():
    model = U.train({"free": 50, "bets": 20, "green": 40, "garden": 30, "e": 1})
    split = lambda name: U.split_name(name, model.words, model.unseen)
    assert split("freebets") == ["free", "bets"] and split("greengarden") == ["green", "garden"]
    assert "".join(split("zzqfreeqzz")) == "zzqfreeqzz" and split("") == []


def test_rules_and_words(spark):
    rows = [(1, "http://a.NET/x", "net/", "block"), (2, "https://b.example.net/en/1", "example.net/en/", "allow"), (3, "https://example.com/de/", "example.com/de/", "block"),
            (4, "x://a.org/fr/a?b#c", "org/fr/", "allow"), (5, "http://www.cheapcasino.com/win", None, "block"), (6, "http://city-library.org/en/", None, "allow"),
            (7, None, None, "allow"), (8, "no address", None, "allow"), (9, "http://planet", None, "allow"), (10, "http://?net/", None, "allow"), (10, "http://?net/", None, "allow")]
    pages = spark.createDataFrame([(i, u, "h") for i, u, _, _ in rows], "page_id long, url string, host string")
    got = U.judge(pages).orderBy("page_id").collect()
    assert [(r["page_id"], r["rule"], r["verdict"]) for r in got] == [(i, r, v) for i, _, r, v in rows]
    assert (got[0]["host"], got[0]["path"], got[3]["path"], got[8]["host"], got[6]["host"]) == ("a.net", "/x", "/fr/a", "planet", "")
    assert U.judge(pages.limit(0)).count() == 0


def test_names_that_run_words_together(spark):
    # made up for the test; the text also names an address, which must not make its name a word
    text = ("<script>cheapcasino</script><p class='cheapcasino'>A cheap caf&eacute;, a free bonus &amp; a casino: see www.cheapcasino.com/ or "
            "http://cheappills/ about green gardens and old planets</p>")
    verdicts = {"http://www.cheapcasino.com/": "block", "http://cheappills.com/": "block", "http://freecasinobonus.com/about": "block",
                "http://greengardens.com/": "allow", "http://oldplanets.com/about": "allow"}
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(verdicts)] + [(9, None, None)], "page_id long, url string, html string")
    assert [r["verdict"] for r in U.judge(pages).orderBy("page_id").collect()] == [*verdicts.values(), "allow"]
    counts = {r["word"]: r["n"] for r in U.word_counts(pages).collect()}
    assert counts["café"] == 5 and counts["a"] == 15 and not {"cheapcasino", "cheappills", "amp", "class"} & counts.keys()


def test_verdicts_do_not_depend_on_the_number_of_words(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    many = " ".join(f"{a}{b}{c}{d}q" for a in letters for b in letters for c in letters for d in letters[:4])  # 70,304 different words
    urls = ["http://freecasinobonus.com/about", "http://greengardens.com/"]
    for text in ("green gardens", f"{many} {many} green gardens"):
        pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
        assert [r["verdict"] for r in U.judge(pages).orderBy("page_id").collect()] == ["block", "allow"]
    assert U.word_counts(pages).count() == 70306


def test_names_in_the_tables(spark, sf001):
    rows = U.judge_pages(spark, sf001).where("rule is null").collect()
    telling = ("casino-win", "free-bets", "cheap-pills", "spam-farm", "adult-x", "ads-track")
    assert rows and all((r["verdict"] == "block") == any(t in r["host"] for t in telling) for r in rows)
