"""Jobs compared with plain-Python re-computations over the same stored rows.

Each check reads the Parquet rows with pyarrow and recomputes the job's
result row by row, sharing no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tidewater.plans import audit, crm_replies, workspace

FOLDERS = ["sf0.01", "odd"]
TASKS = "3f2a9c1e-5b7d-4e21-9a0c-7d1e2b3c4a50"
WIKI = "8c1d0e2f-6a4b-4c3d-8e9f-0a1b2c3d4e5f"


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def root_of(data_root, folder):
    path = data_root / folder
    if not path.is_dir():
        pytest.skip(f"no {folder} tables")
    return str(path)


def instant(text):
    if text in (None, ""):
        return None
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return Decimal(repr(v)).normalize()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, key):
    return {r[key]: {k: norm(v) for k, v in r.asDict().items()} for r in df.collect()}


def first_property(props, pid):
    for name in sorted(props):
        if isinstance(props[name], dict) and props[name].get("id") == pid:
            return props[name]
    return None


def ids_of(prop, kind, field="id"):
    if not prop or not isinstance(prop.get(kind), list):
        return ()
    return tuple(e.get(field) if isinstance(e, dict) else None for e in prop[kind])


def dig(value, *path):
    for step in path:
        if isinstance(step, int):
            if not isinstance(value, list) or len(value) <= step:
                return None
        elif not isinstance(value, dict):
            return None
        value = value[step] if isinstance(step, int) else value.get(step)
    return value


def json_or_none(value):
    return None if value is None else json.loads(json.dumps(value))


@pytest.mark.parametrize("folder", FOLDERS)
def test_workspace_tasks(spark, data_root, folder):
    root = root_of(data_root, folder)
    expected = defaultdict(list)
    for env in table(root, "raw_ws_page"):
        if env["success"] is not True:
            continue
        page = json.loads(env["content"]) if env["content"] is not None else {}
        if dig(page, "parent", "database_id") != TASKS:
            continue
        props = page.get("properties") or {}
        p = {pid: first_property(props, pid) for pid in [
            "title", "st%3Au", "pr%7Bi", "tg%40s", "%3ErQ", "as%5Eg", "ts%25t", "du%3De", "es%3Ft", "dn%21e",
            "lk%2Fn", "pa%26r", "sb%2Ct", "el%3Bp", "nt%60s", "id%7Cn", "pt%2Bs"]}
        est = dig(p["es%3Ft"], "number")
        expected[env["id"]].append({
            "name": dig(p["title"], "title", 0, "text", "content"),
            "status": dig(p["st%3Au"], "status", "name"),
            "priority": dig(p["pr%7Bi"], "select", "name"),
            "tags": ids_of(p["tg%40s"], "multi_select", "name"),
            "requester_ids": ids_of(p["%3ErQ"], "people"),
            "assignee_ids": ids_of(p["as%5Eg"], "people"),
            "tester_ids": ids_of(p["ts%25t"], "people"),
            "due": instant(dig(p["du%3De"], "date", "start")),
            "estimate": None if est is None else int(Decimal(str(est)).quantize(Decimal(1), ROUND_HALF_UP)),
            "done": dig(p["dn%21e"], "checkbox"),
            "link": dig(p["lk%2Fn"], "url"),
            "parent_ids": ids_of(p["pa%26r"], "relation"),
            "subtask_ids": ids_of(p["sb%2Ct"], "relation"),
            "elapsed": norm(dig(p["el%3Bp"], "formula", "number")),
            "notes": json_or_none(dig(p["nt%60s"], "rich_text")),
            "task_no": dig(p["id%7Cn"], "unique_id", "number"),
            "points": norm(dig(p["pt%2Bs"], "rollup", "number")),
            "created_time": instant(page.get("created_time")),
            "created_by": dig(page, "created_by", "id"),
            "archived": page.get("archived"),
        })
    got = spark_rows(workspace.workspace_tasks(spark, root), "page_id")
    assert set(got) == set(expected)
    for pid, copies in expected.items():
        row = dict(got[pid])
        row["notes"] = None if row["notes"] is None else json.loads(row["notes"])
        assert any(all(row[c] == v for c, v in want.items()) for want in copies), (pid, row, copies)


@pytest.mark.parametrize("folder", FOLDERS)
def test_workspace_wiki(spark, data_root, folder):
    root = root_of(data_root, folder)
    expected = defaultdict(list)
    for env in table(root, "raw_ws_page"):
        if env["success"] is not True:
            continue
        page = json.loads(env["content"]) if env["content"] is not None else {}
        if dig(page, "parent", "database_id") != WIKI:
            continue
        props = page.get("properties") or {}
        v = first_property(props, "vf%40y")
        by = dig(v, "verification", "verified_by")
        expected[env["id"]].append({
            "title": dig(first_property(props, "title"), "title", 0, "text", "content"),
            "owner_ids": ids_of(first_property(props, "ow%3An"), "people"),
            "area": dig(first_property(props, "ar%7Ba"), "select", "name"),
            "verification_state": dig(v, "verification", "state"),
            "verified_from": instant(dig(v, "verification", "date", "start")),
            "verified_until": instant(dig(v, "verification", "date", "end")),
            "verified_by": by,
            "tags": ids_of(first_property(props, "wt%40g"), "multi_select", "name"),
            "last_edited": instant(dig(first_property(props, "le%3Dd"), "last_edited_time")),
            "created_by": dig(first_property(props, "wc%24b"), "created_by", "id"),
            "archived": page.get("archived"),
        })
    got = spark_rows(workspace.workspace_wiki(spark, root), "page_id")
    assert set(got) == set(expected)
    for pid, copies in expected.items():
        row = dict(got[pid])
        row["verified_by"] = None if row["verified_by"] is None else json.loads(row["verified_by"])
        assert any(all(row[c] == v for c, v in want.items()) for want in copies), (pid, row, copies)


def crm_text(doc, key, empty=("",)):
    value = doc.get(key)
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if isinstance(value, bool):
        text = "true" if value else "false"
    return None if text in empty else text


def yes_no(text):
    return None if text is None else {"Y": True, "N": False, "true": True, "false": False, "1": True, "0": False}[text]


def repaired(text):
    if text in (None, "None", ""):
        return None
    try:
        return json.loads(text)
    except ValueError:
        return json.loads(text.replace("'", '"'))


@pytest.mark.parametrize("folder", FOLDERS)
def test_contact_touches_replay(spark, data_root, folder):
    root = root_of(data_root, folder)
    replies = table(root, "api_responses")
    run_time = {}
    for r in replies:
        if r["fetched_at"] is not None:
            run_time[r["run_id"]] = min(run_time.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    per_run = defaultdict(dict)
    for r in replies:
        if r["source"] != "crm.contact" or r["strategy"] != "detail" or r["page_no"] is not None:
            continue
        try:
            result = json.loads(r["body"]).get("result") if r["body"] is not None else None
        except (ValueError, AttributeError):
            continue
        if isinstance(result, dict):
            per_run[r["run_id"]][int(result["ID"])] = True
    state = {}
    for run in sorted(per_run):
        for cid in per_run[run]:
            if cid in state:
                at = run_time.get(run)
                state[cid] = (run, None if at is None else at.astimezone(dt.timezone.utc).replace(tzinfo=None))
            else:
                state[cid] = (run, None)
    got = {r["id"]: (r["run_id"], r["updated_at"]) for r in crm_replies.contacts_touch(spark, root).collect()}
    assert got == state


@pytest.mark.parametrize("folder", FOLDERS)
def test_list_records_take_latest_accepted_run(spark, data_root, folder):
    root = root_of(data_root, folder)
    pages = defaultdict(list)
    for r in table(root, "api_responses"):
        if r["source"] == "crm.activity" and r["strategy"] == "list":
            pages[r["run_id"]].append(r)
    latest = {}
    for run in sorted(pages):
        records, ok = [], True
        for page in sorted(pages[run], key=lambda p: p["page_no"]):
            try:
                body = json.loads(page["body"])
            except (TypeError, ValueError):
                ok = False
                break
            result = body.get("result") if isinstance(body, dict) else None
            if page["status"] != 200 or not isinstance(result, list) or not all(isinstance(e, dict) for e in result):
                ok = False
                break
            records += result
        if ok:
            for rec in records:
                latest[int(rec["ID"])] = (run, rec.get("SUBJECT"), rec.get("COMPLETED") == "Y" if rec.get("COMPLETED") else None)
    got = {r["id"]: (r["run_id"], r["subject"], r["completed"]) for r in crm_replies.crm_activities(spark, root).collect()}
    assert got == latest


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_profile(spark, data_root, folder):
    root = root_of(data_root, folder)
    present, empty, values = Counter(), Counter(), defaultdict(set)
    for name in audit.RAW_TABLES:
        for env in table(root, name):
            try:
                doc = json.loads(env["content"]) if env["content"] is not None else None
            except ValueError:
                continue
            if not isinstance(doc, dict):
                continue
            for key, value in doc.items():
                present[(name, key)] += 1
                text = value if isinstance(value, str) else json.dumps(value)
                if value is None or text in ("", "[]", "false"):
                    empty[(name, key)] += 1
                values[(name, key)].add(json.dumps(value, sort_keys=True, separators=(",", ":")))
    got = {(r["table_name"], r["key"]): r for r in audit.payload_key_profile(spark, root).collect()}
    assert set(got) == set(present)
    for k, row in got.items():
        assert row["present_rows"] == present[k] and row["empty_rows"] == empty[k], k
        exact = len(values[k])
        assert abs(row["distinct_values"] - exact) <= 0.05 * exact, (k, row["distinct_values"], exact)


def parsed_body(body):
    try:
        return json.loads(body) if body is not None else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_crm_run_report(spark, data_root, folder):
    from tidewater.plans import runs

    root = root_of(data_root, folder)
    replies = table(root, "api_responses")
    latest = {}
    for r in replies:
        latest[r["source"]] = max(latest.get(r["source"], r["run_id"]), r["run_id"])
    extract = defaultdict(list)
    for r in replies:
        if r["run_id"] == latest[r["source"]]:
            extract[r["source"]].append(r)

    def outcome(rows):
        ok, count, listed, requested = True, 0, set(), set()
        for r in rows:
            body = parsed_body(r["body"])
            result = body.get("result") if isinstance(body, dict) else None
            counted = r["page_no"] is not None or r["strategy"] in ("enum", "fields")
            if counted:
                shape = isinstance(result, dict) if r["strategy"] == "fields" else (
                    isinstance(result, list) and all(isinstance(e, dict) for e in result))
                ok = ok and r["status"] == 200 and shape
            if r["strategy"] == "detail":
                if r["page_no"] is not None and isinstance(result, list):
                    listed |= {e.get("ID") for e in result if isinstance(e, dict) and e.get("ID") is not None}
                elif r["page_no"] is None:
                    requested.add(r["url"].rsplit("id=", 1)[1])
            elif r["strategy"] in ("list", "enum") and isinstance(result, list) and (r["status"] == 200 or r["strategy"] == "list"):
                count += len(result)
            elif r["strategy"] == "fields" and isinstance(result, dict) and r["status"] == 200:
                count += len(result)
        if rows and rows[0]["strategy"] == "detail":
            count = len({str(x) for x in listed} & requested)
        return ok, count

    config = [r for r in table(root, "sync_config") if r["origin"] == "crm" and r["active"]]
    expected = {}
    for c in config:
        rows = extract.get(c["source_name"])
        if not rows:
            expected[c["id"]] = (False, False, None)
        else:
            ok, count = outcome(rows)
            expected[c["id"]] = (True, ok, count if ok else None)
    got = {r["id"]: (r["attempted"], r["loaded"], r["raw_rows"]) for r in runs.crm_replication_run(spark, root).collect()}
    assert got == expected


def strict_int(text):
    return None if text is None else int(text)


def dec(text):
    return None if text is None else Decimal(text).normalize()


def json_ints(value):
    if not isinstance(value, list):
        return None
    try:
        return tuple(int(x) for x in value)
    except (TypeError, ValueError):
        return None


def scrubbed(text, tokens):
    if text is None:
        return None
    for token in tokens:
        text = text.replace(token, "")
    return text or None


@pytest.mark.parametrize("folder", FOLDERS)
def test_crm_products(spark, data_root, folder):
    root = root_of(data_root, folder)
    pages = defaultdict(list)
    for r in table(root, "api_responses"):
        if r["source"] == "crm.product" and r["strategy"] == "list":
            pages[r["run_id"]].append(r)
    latest = {}
    for run in sorted(pages):
        records, ok = [], True
        for page in sorted(pages[run], key=lambda p: p["page_no"]):
            body = parsed_body(page["body"])
            result = body.get("result") if isinstance(body, dict) else None
            if page["status"] != 200 or not isinstance(result, list) or not all(isinstance(e, dict) for e in result):
                ok = False
                break
            records += result
        if not ok:
            continue
        for p in records:
            t = lambda k, empty=("",), p=p: crm_text(p, k, empty)
            latest[int(p["ID"])] = {
                "name": t("NAME", ()), "price": dec(t("PRICE")), "currency_id": t("CURRENCY_ID", ()),
                "active": yes_no(t("ACTIVE")), "vat_included": yes_no(t("VAT_INCLUDED", ("", "false"))),
                "vat_id": strict_int(scrubbed(t("VAT_ID", ()), ["#N/A", "false"])),
                "measure": strict_int(scrubbed(t("MEASURE", ()), ["#N/A", "false"])),
                "description": scrubbed(t("DESCRIPTION", ()), ["[]", "false"]),
                "section_id": strict_int(scrubbed(t("SECTION_ID", ()), ["#N/A", "false"])),
                "date_create": instant(t("DATE_CREATE")), "run_id": run,
            }
    got = spark_rows(crm_replies.crm_products(spark, root), "id")
    assert set(got) == set(latest)
    for key, want in latest.items():
        assert all(got[key][c] == v for c, v in want.items()), (key, got[key], want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_leads_take_latest_successful_reply(spark, data_root, folder):
    root = root_of(data_root, folder)
    best = {}
    for r in table(root, "api_responses"):
        if r["source"] != "crm.lead" or r["strategy"] != "detail" or r["page_no"] is not None:
            continue
        body = parsed_body(r["body"])
        result = body.get("result") if isinstance(body, dict) else None
        if not isinstance(result, dict):
            continue
        version = (r["run_id"], r["attempt"], r["request_id"])
        lead = int(result["ID"])
        if lead not in best or version > best[lead][0]:
            best[lead] = (version, result)
    got = spark_rows(crm_replies.crm_leads(spark, root), "id")
    assert set(got) == set(best)
    for lead, (version, d) in best.items():
        t = lambda k, empty=("",): crm_text(d, k, empty)
        values = [e.get("VALUE") for e in d.get("WEB") or []] if isinstance(d.get("WEB"), list) else []
        want = {
            "title": t("TITLE", ()), "name": t("NAME"), "status_id": t("STATUS_ID", ()), "opportunity": dec(t("OPPORTUNITY")),
            "date_modify": instant(t("DATE_MODIFY")), "source_id": t("SOURCE_ID", ("", "false")),
            "webs": tuple(values) if values else None, "run_id": version[0],
        }
        assert all(got[lead][c] == v for c, v in want.items()), (lead, got[lead], want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_and_category_dimensions(spark, data_root, folder):
    root = root_of(data_root, folder)

    def latest(source):
        rows = []
        for r in table(root, "api_responses"):
            body = parsed_body(r["body"])
            if r["source"] == source and r["strategy"] == "enum" and r["status"] == 200 and isinstance(body, dict) \
                    and isinstance(body.get("result"), list):
                rows.append((r["fetched_at"], r["request_id"], body["result"]))
        return max(rows, key=lambda x: (x[0], x[1]))[2] if rows else []

    def element_id(e, pos):
        raw = e.get("ID")
        if raw is None or raw == "" or (not isinstance(raw, (str, bool)) and raw == 0):
            return pos
        return int(raw)

    stages = Counter(
        (element_id(e, i), None if e.get("SORT") in (None, "") else int(e["SORT"]), e.get("NAME"),
         e.get("STATUS_ID") or None, None if e.get("CATEGORY_ID") in (None, "") else int(e["CATEGORY_ID"]))
        for i, e in enumerate(latest("crm.dealcategory.stage"))
    )
    assert Counter(tuple(r) for r in crm_replies.crm_deal_stages(spark, root).collect()) == stages
    categories = Counter(
        (element_id(e, i), e.get("NAME"), None if e.get("SORT") in (None, "") else int(e["SORT"]))
        for i, e in enumerate(latest("crm.dealcategory"))
    )
    assert Counter(tuple(r) for r in crm_replies.crm_deal_categories(spark, root).collect()) == categories


@pytest.mark.parametrize("folder", FOLDERS)
def test_deal_field_catalog(spark, data_root, folder):
    root = root_of(data_root, folder)
    replies = []
    for r in table(root, "api_responses"):
        body = parsed_body(r["body"])
        if r["source"] == "crm.deal.fields" and r["strategy"] == "fields" and r["status"] == 200 \
                and isinstance(body, dict) and isinstance(body.get("result"), dict):
            replies.append((r["fetched_at"], r["request_id"], body["result"]))
    result = max(replies, key=lambda x: (x[0], x[1]))[2] if replies else {}

    def flag(v):
        return None if v is None else bool(v)

    expected = {
        name: (
            str(entry["ID"]) if entry.get("ID") is not None else (name if name.isdigit() else str(pos)),
            entry.get("type"), entry.get("title"),
            flag(entry.get("isMultiple")), flag(entry.get("isRequired")), flag(entry.get("isReadOnly")),
        )
        for pos, (name, entry) in enumerate(result.items())
    }
    got = {r["field_name"]: tuple(r)[1:] for r in crm_replies.deal_field_catalog(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_task_roots_on_stored_pages(spark, data_root, folder):
    root = root_of(data_root, folder)
    tasks = {r["page_id"]: (list(r["parent_ids"]) or [None])[0] for r in workspace.workspace_tasks(spark, root).collect()}
    expected = {}
    for node in tasks:
        seen, cur, depth = {node}, node, 0
        while True:
            parent = tasks.get(cur)
            if parent is None or parent not in tasks:
                expected[node] = (cur, depth)
                break
            if parent in seen:
                expected[node] = (None, None)
                break
            seen.add(parent)
            cur, depth = parent, depth + 1
    got = {r["page_id"]: (r["root_id"], r["depth"]) for r in workspace.task_hierarchy_roots(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_wrap_round_trip(spark, data_root, folder):
    from tidewater.plans import runs

    root = root_of(data_root, folder)
    source = {str(r["id"]): r for r in table(root, "sync_config")}
    got = runs.envelope_wrap(spark, root).collect()
    assert sorted(r["id"] for r in got) == sorted(source)

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, dt.datetime):
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
        if isinstance(v, list):
            return json.dumps(v, separators=(",", ":"))
        return str(v)

    for r in got:
        content = json.loads(r["content"])
        assert r["success"] is True
        assert content == {k: text(v) for k, v in source[r["id"]].items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_list_and_fields_decoders(spark, data_root, folder):
    root = root_of(data_root, folder)
    replies = table(root, "api_responses")
    pages = defaultdict(list)
    for r in replies:
        if r["strategy"] == "list":
            pages[(r["run_id"], r["source"])].append(r)
    want_list = Counter()
    for (run, source), rows in pages.items():
        records, ok = [], True
        for page in sorted(rows, key=lambda p: p["page_no"]):
            body = parsed_body(page["body"])
            result = body.get("result") if isinstance(body, dict) else None
            if page["status"] != 200 or not isinstance(result, list) or not all(isinstance(e, dict) for e in result):
                ok = False
                break
            records += result
        if ok:
            for pos, rec in enumerate(records):
                rid = rec.get("ID")
                want_list[(run, source, str(rid) if rid is not None else str(pos), json.dumps(rec, sort_keys=True))] += 1
    got_list = Counter(
        (r["run_id"], r["source"], r["id"], json.dumps(json.loads(r["content"]), sort_keys=True))
        for r in crm_replies.list_page_decode(spark, root).collect()
    )
    assert got_list == want_list

    want_fields = Counter()
    for r in replies:
        body = parsed_body(r["body"])
        if r["strategy"] != "fields" or r["status"] != 200 or not isinstance(body, dict) or not isinstance(body.get("result"), dict):
            continue
        for pos, (key, entry) in enumerate(body["result"].items()):
            content = {"ID": key, **entry} if "ID" not in entry else entry
            want_fields[(r["request_id"], key, key if key.isdigit() else str(pos), json.dumps(content, sort_keys=True))] += 1
    got_fields = Counter(
        (r["request_id"], r["field_name"], r["id"], json.dumps(json.loads(r["content"]), sort_keys=True))
        for r in crm_replies.fields_decode(spark, root).collect()
    )
    assert got_fields == want_fields


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_failures_are_the_failed_envelopes(spark, data_root, folder):
    root = root_of(data_root, folder)
    decoded = crm_replies.detail_fetch_decode(spark, root).collect()
    want = Counter()
    for r in decoded:
        if r["success"]:
            continue
        c = json.loads(r["content"])
        status = c.get("STATUS_CODE")
        want[(r["run_id"], r["source"], r["id"], c.get("ERROR"), c.get("URL"),
              None if status is None else str(status), c.get("DATA"), r["attempts"])] += 1
    got = Counter(tuple(r) for r in crm_replies.api_fetch_failures(spark, root).collect())
    assert got == want
    assert all("/rest/" not in (r[4] or "") or "/***/" in r[4] for r in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clustered_write_keeps_every_row(spark, data_root, folder):
    from tidewater.plans import runs, sales

    root = root_of(data_root, folder)
    written = runs.clustered_orders(spark, root)
    source = sales.sales_invoices(spark, root).select(*written.columns)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, source.collect()))


def latest_enum(replies, source):
    rows = []
    for r in replies:
        body = parsed_body(r["body"])
        if r["source"] == source and r["strategy"] == "enum" and r["status"] == 200 and isinstance(body, dict) \
                and isinstance(body.get("result"), list):
            rows.append((r["fetched_at"], r["request_id"], body["result"]))
    return max(rows, key=lambda x: (x[0], x[1]))[2] if rows else []


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_table_health(spark, data_root, folder):
    root = root_of(data_root, folder)
    expected = {}
    for name in audit.RAW_TABLES:
        rows = table(root, name)
        ids = Counter(r["id"] for r in rows)
        expected[name] = (
            len(rows), sum(1 for r in rows if r["success"] is False), sum(1 for r in rows if r["success"] is None),
            sum(1 for i in ids if i is not None), sum(1 for i, n in ids.items() if n > 1),
        )
    got = {r["table_name"]: tuple(r)[1:] for r in audit.raw_table_health(spark, root).collect()}
    assert got == expected
