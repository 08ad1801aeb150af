"""Field extraction of single pages. All pages here are made up for the tests."""

from tenderlake.functions import page_fields as pf

NEW_LAYOUT = """<html><body><table>
<tr><td><input id="PIID" value="AB&amp;12" type="text"></td></tr>
<tr><td><input type="text" value="P00003" id="modNumber"></td></tr>
<tr><td><input id='vendorName' value='ACME  Tools '></td></tr>
<tr><td><input id="signedDate"></td></tr>
<tr><td id="displayAwardType">  BPA CALL </td></tr>
<tr id="vendorDetails" style="display:none"><td>v</td></tr>
<tr id="busTypestr"><td><input type="checkbox" checked="true"></td><td> Small Business </td>
<td><input type="checkbox" checked="checked"></td><td>LLC</td>
<td><input type="checkbox" checked="false"></td><td>S Corp</td>
<td><input type="checkbox" checked="true"></td><td> Corporate Entity, Not Tax Exempt </td></tr>
<tr id="sociotr"><td><input type="checkbox" checked="true"></td><td> Woman Owned </td></tr>
</table><textarea id="descriptionOfContractRequirement">
  R&amp;D work  </textarea></body></html>"""

OLD_LAYOUT = """<table><tr id="vendorDetails" style="display: block"><td>v</td></tr>
<tr id="ccrVersion"><td>Registration</td></tr>
<tr><td>Socio</td><td>Economic</td><td><table><tr>
<td><input type="checkbox" checked="true"></td><td> Veteran Owned </td>
<td><input type="checkbox"></td><td> Native Owned </td>
</tr></table></td></tr></table>"""


def test_inputs_by_id_any_attribute_order_and_entities():
    p = pf.parse_contract_page(NEW_LAYOUT)
    assert p["award_id"] == "AB&12"
    assert p["mod_number"] == "P00003"
    assert p["legal_business_name"] == "ACME  Tools "
    assert p["signed_date"] is None and "signedDate" in p["no_value"]
    assert p["ref_idv_id"] is None and "idvPIID" not in p["no_value"]
    assert p["total_obligated_amount"] is None
    assert p["award_type"] == "  BPA CALL "
    assert p["description"] == "R&D work"


def test_checked_boxes_need_exactly_true():
    p = pf.parse_contract_page(NEW_LAYOUT)
    assert p["has_socio_data"] is False
    assert p["business_type"] == "Small Business,Corporate Entity, Not Tax Exempt"
    assert p["socio_new"] == "Woman Owned"
    assert p["line_of_business"] == ""


def test_old_layout_socio_path():
    p = pf.parse_contract_page(OLD_LAYOUT)
    assert p["has_socio_data"] is True
    assert p["socio_old"] == "Veteran Owned"


def test_missing_form_and_empty_page():
    p = pf.parse_contract_page("<html><body>Service Unavailable</body></html>")
    assert p["award_id"] is None and p["no_value"] == [] and p["has_socio_data"] is True
    assert pf.parse_contract_page("")["description"] is None


def test_award_labels_take_next_sibling_description():
    html = ('<div class="award-info-wrapper"><span class="open-label">Agency:</span> '
            '<span class="open-description">Dept &amp; Co</span>'
            '<div class="row"><span class="open-label">Award Year:</span><span class="open-description">2003</span></div>'
            '<span class="open-label">Amount:</span><span class="open-label">Phase:</span>'
            '<span class="open-description">Phase I</span></div>')
    p = pf.parse_award_page(html)
    assert p["has_wrapper"] and p["agency"] == "Dept & Co" and p["award_year"] == "2003"
    assert p["amount"] == "Phase I" and p["phase"] == "Phase I" and p["duns"] == ""
    assert pf.parse_award_page("<html>not found</html>")["has_wrapper"] is False


def test_search_page_boxes_links_and_counter():
    html = ('<span><b>1</b> - <b>30</b> of <b>61</b></span>'
            '<table class="resultbox1"><a title="Click here to drill down by Award ID"> A1 </a>'
            '<a title="Click here to drill down by Referenced IDV">  </a>'
            '<a title="View" href="javascript:view(\'/v?id=1\')">View</a></table>'
            '<table class="resultbox2 x"><a title="Click here to drill down by Award ID">A2</a>'
            '<a title="Click here to drill down by Referenced IDV"> I7 </a></table>')
    p = pf.parse_search_page(html)
    assert p["boxes"] == [{"award_id": "A1", "idv": None}, {"award_id": "A2", "idv": "I7"}]
    assert p["links"] == ["/v?id=1"] and p["total"] == 61 and p["heading_total"] is None
    heading = '<span class="results_heading">Results</span><span class="results_heading"><b>1</b> - <b>7</b> of <b>7</b></span>'
    assert pf.parse_search_page(heading)["heading_total"] == 7 and pf.parse_search_page(heading)["total"] is None


def test_award_search_items_and_counter():
    html = ('<div class="search-result-counter"> Displaying 1 - 10 of 23 </div><ul>'
            '<li class="search-result"><a href="/award/5">x</a><div class="search-result-sub-title">'
            '<span>Firm: Acme &amp; Co</span></div></li>'
            '<li class="search-result"><a href="/award/6">y</a></li></ul>')
    p = pf.parse_award_search_page(html)
    assert p["total"] == 23
    assert p["items"][0] == {"position": 1, "firm_line": "Firm: Acme & Co", "href": "/award/5"}
    assert p["items"][1]["firm_line"] is None
    assert pf.parse_award_search_page("<div>none</div>")["total"] is None


def test_paging_queries_equal_a_direct_expansion(spark, sf001):
    import math

    from tenderlake.functions.page_fields import parse_award_search_page, parse_search_page
    from tenderlake.plans import pages as page_jobs
    from tenderlake.sources.tables import load

    want = set()
    for r in load(spark, sf001, "search_pages").collect():
        total = parse_search_page(r["html"])["total"]
        if total is not None:
            want |= {(r["page_id"], 30 * i) for i in range(total // 30 + 1)}
    assert {(r["page_id"], r["start"]) for r in page_jobs.result_paging(spark, sf001).collect()} == want

    want = set()
    for r in load(spark, sf001, "award_search_pages").collect():
        total = parse_award_search_page(r["html"])["total"]
        if r["page_no"] == 0 and total is not None:
            base = "/search/award/all/?firm=" + r["keyword"].replace("&", "%20%26%20")
            for p in range(max(math.ceil(total / 10), 1)):
                want.add((r["keyword"], p, base + (f"&page={p}" if p else "")))
    got = {(r["keyword"], r["page"], r["url"]) for r in page_jobs.award_search_paging(spark, sf001).collect()}
    assert got == want


def test_search_index_and_worklist_equal_a_direct_build(spark, odd_dir):
    from tenderlake.functions.page_fields import parse_search_page
    from tenderlake.plans import pages as page_jobs
    from tenderlake.sources.tables import load

    index = {}
    for r in load(spark, odd_dir, "search_pages").collect():
        for box in parse_search_page(r["html"])["boxes"]:
            if box["award_id"] is not None:
                index.setdefault(box["award_id"], set())
                if box["idv"]:
                    index[box["award_id"]].add(box["idv"])
    got = {r["award_id"]: list(r["idvs"]) for r in page_jobs.contract_search_index(spark, odd_dir).collect()}
    assert got == {a: sorted(v) for a, v in index.items()}

    want = set()
    for a, idvs in index.items():
        bare = f"PIID%3A%22{a}%22"
        want |= {(a, i, f"{bare}+REF_IDV_PIID%3A%22{i}%22") for i in idvs} if idvs else {(a, None, bare)}
    got = {(r["award_id"], r["idv"], r["query"]) for r in page_jobs.contract_query_worklist(spark, odd_dir).collect()}
    assert got == want


def test_latest_award_page_equals_a_direct_pick(spark, odd_dir):
    from tenderlake.functions.page_fields import parse_award_page
    from tenderlake.plans import pages as page_jobs
    from tenderlake.sources.tables import load

    rows = load(spark, odd_dir, "award_pages").collect()
    counts, best = {}, {}
    for r in rows:
        counts[r["url"]] = counts.get(r["url"], 0) + 1
        if parse_award_page(r["html"])["has_wrapper"]:
            key = (r["fetched_at"], r["page_id"])
            if r["url"] not in best or key > best[r["url"]]:
                best[r["url"]] = key
    want = {u: (pid, t, counts[u]) for u, (t, pid) in best.items()}
    got = {r["url"]: (r["page_id"], r["fetched_at"], r["n_fetches"])
           for r in page_jobs.latest_award_page(spark, odd_dir).collect()}
    assert got == want


def test_award_extraction_equals_a_direct_join(spark, odd_dir):
    from tenderlake.functions.page_fields import parse_award_page, parse_award_search_page
    from tenderlake.plans import pages as page_jobs
    from tenderlake.sources.tables import load

    links = []
    for r in load(spark, odd_dir, "award_search_pages").collect():
        for item in parse_award_search_page(r["html"])["items"]:
            line = item["firm_line"]
            if line is not None and line[5:] == r["keyword"]:
                links.append((r["page_id"], item["position"], r["keyword"], item["href"]))
    got_links = sorted(tuple(r) for r in page_jobs.award_search_links(spark, odd_dir)
                       .select("page_id", "position", "keyword", "href").collect())
    assert got_links == sorted(links)

    fetched = {}
    for r in load(spark, odd_dir, "award_pages").collect():
        facts = parse_award_page(r["html"])
        if facts["has_wrapper"]:
            fetched.setdefault(r["url"], []).append((r["page_id"], facts))
    cols = ["agency", "award_year", "amount", "phase", "program", "contract_id", "duns"]
    want = sorted((kw, pid, "https://awards.example.test" + href, *[f[c] for c in cols])
                  for _, _, kw, href in links if href is not None
                  for pid, f in fetched.get("https://awards.example.test" + href, []))
    got = sorted(tuple(r) for r in page_jobs.award_page_extraction(spark, odd_dir)
                 .select("keyword", "page_id", "url", *cols).collect())
    assert got == want
