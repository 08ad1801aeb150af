"""Field extraction of one page of each landed page type (one parse per page).

These are the per-row helpers the page operators run inside Arrow batches; they return plain
dicts and lists that map one-to-one onto the operators' output schemas.
"""

from __future__ import annotations

from tenderlake.functions.html_dom import Document, Element
from tenderlake.schemas import AWARD_LABELS, CATEGORY_GROUPS, INPUT_FIELDS, TOTAL_FIELD

AWARD_ID_TITLE = "Click here to drill down by Award ID"
IDV_TITLE = "Click here to drill down by Referenced IDV"


def _is_checkbox(n: Element) -> bool:
    return n.attrs.get("type") == "checkbox"


def _checked_names(doc: Document, container: Element | None) -> str:
    """Trimmed text of the next cell after each checkbox whose checked attribute is exactly 'true'."""
    if container is None:
        return ""
    names = []
    for box in doc.find_all("input", _is_checkbox, within=container):
        if box.attrs.get("checked") == "true":
            cell = doc.find_next(box, "td")
            names.append(cell.text().strip() if cell is not None else "")
    return ",".join(names)


def _old_socio(doc: Document) -> str:
    anchor = doc.by_id("tr", "ccrVersion")
    if anchor is None:
        return ""
    row = doc.next_sibling(anchor, "tr")
    if row is None:
        return ""
    first = doc.find("td", within=row)
    if first is None:
        return ""
    following = doc.find_next(first, "td")
    if following is None:
        return ""
    cell = doc.next_sibling(following, "td")
    return _checked_names(doc, cell)


def parse_contract_page(html: str) -> dict:
    """Every field of a contract detail page.

    ``values[col]`` is the value attribute of the first input with the field's id, None when the
    input is absent or has no value attribute; ``no_value`` lists the element ids whose first input
    has no value attribute. Category groups are read whatever the layout; the caller picks.
    """
    doc = Document(html)
    values: dict[str, str | None] = {}
    no_value: list[str] = []
    for element_id, col in INPUT_FIELDS + [TOTAL_FIELD]:
        node = doc.by_id("input", element_id)
        if node is None:
            values[col] = None
        elif "value" not in node.attrs:
            values[col] = None
            no_value.append(element_id)
        else:
            values[col] = node.attrs["value"] or ""
    award_type = doc.by_id("td", "displayAwardType")
    textarea = doc.by_id("textarea", "descriptionOfContractRequirement")
    details = doc.by_id("tr", "vendorDetails")
    has_socio = not (details is not None and "display:none" in (details.attrs.get("style") or ""))
    out = dict(values)
    out["no_value"] = no_value
    out["award_type"] = award_type.text() if award_type is not None else None
    out["description"] = textarea.text().strip() if textarea is not None else None
    out["has_socio_data"] = has_socio
    for row_id, col in CATEGORY_GROUPS:
        out[col] = _checked_names(doc, doc.by_id("tr", row_id))
    out["socio_new"] = _checked_names(doc, doc.by_id("tr", "sociotr"))
    out["socio_old"] = _old_socio(doc)
    return out


def parse_search_page(html: str) -> dict:
    """Result boxes (award id, vehicle), detail links and the heading total of a contract search page."""
    doc = Document(html)
    boxes = []
    for table in doc.find_all("table", lambda n: n.has_class("resultbox1") or n.has_class("resultbox2")):
        award = doc.find("a", lambda n: AWARD_ID_TITLE in (n.attrs.get("title") or ""), within=table)
        idv = doc.find("a", lambda n: IDV_TITLE in (n.attrs.get("title") or ""), within=table)
        idv_text = idv.text().strip() if idv is not None else ""
        boxes.append({"award_id": award.text().strip() if award is not None else None,
                      "idv": idv_text or None})
    links = []
    for a in doc.find_all("a", lambda n: n.attrs.get("title") == "View"):
        href = a.attrs.get("href") or ""
        start = href.find("('")
        end = href.find("')", start + 2) if start >= 0 else -1
        links.append(href[start + 2:end] if start >= 0 and end >= 0 else None)
    total = None
    thirty = doc.find("b", lambda n: n.text() == "30")
    if thirty is not None:
        nxt = doc.next_sibling(thirty, "b")
        if nxt is not None:
            total = _to_int(nxt.text())
    headings = doc.find_all("span", lambda n: n.has_class("results_heading"))
    bold = list(doc.find_all("b", within=headings[1])) if len(headings) > 1 else []
    heading = bold[-1].text() if bold else None
    return {"boxes": boxes, "links": links, "total": total, "heading_total": _to_int(heading) if bold else None, "heading_text": heading}


def _to_int(text: str) -> int | None:
    try:
        return int(text)
    except ValueError:
        return None


def parse_award_search_page(html: str) -> dict:
    """Result counter and result items (position, firm line, link) of an award search page."""
    doc = Document(html)
    counter = next((n for n in doc.nodes if n.has_class("search-result-counter")), None)
    total = _to_int(counter.text().strip().split(" ")[-1]) if counter is not None else None
    items = []
    for pos, li in enumerate(doc.find_all("li", lambda n: n.has_class("search-result")), start=1):
        sub = doc.find("div", lambda n: n.has_class("search-result-sub-title"), within=li)
        span = doc.find("span", within=sub) if sub is not None else None
        anchor = doc.find("a", within=li)
        items.append({"position": pos, "firm_line": span.text() if span is not None else None,
                      "href": anchor.attrs.get("href") if anchor is not None else None})
    return {"total": total, "items": items}


def parse_award_page(html: str) -> dict:
    """Label/value pairs inside the first award-info wrapper; ``has_wrapper`` False when absent."""
    doc = Document(html)
    wrapper = doc.find("div", lambda n: n.has_class("award-info-wrapper"))
    out: dict = {"has_wrapper": wrapper is not None}
    for label, col in AWARD_LABELS:
        value = ""
        if wrapper is not None:
            span = doc.find("span", lambda n, L=label: n.has_class("open-label") and n.text() == L, within=wrapper)
            if span is not None:
                desc = doc.next_sibling(span, "span", lambda n: n.has_class("open-description"))
                if desc is not None:
                    value = desc.text()
        out[col] = value
    return out
