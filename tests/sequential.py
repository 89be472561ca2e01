"""A row-at-a-time model of ingest, used only to check the Spark operators.

It applies feed rows one by one in (received_at, upload_id, line_no) order
with Python dictionaries, exactly as the rules read, so it is slow but easy
to trust.  Inputs and outputs are lists of dicts.
"""

import datetime

BULK_NULL = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
FORMATS = (
    "%B %d,%Y", "%B %d, %Y", "%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%b %d, %Y", "%d %B %Y",
    "%d %b %Y", "%d-%b-%Y", "%Y/%m/%d", "%Y%m%d", "%Y-%m-%dT%H:%M:%S",
)
PERSON_FIELDS = ("first_name", "last_name", "primary_phone", "city", "country", "organization", "social_media", "notes")


def clean(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def norm_date(v):
    v = clean(v)
    if v is None:
        return None
    squeezed = " ".join(part for part in v.split(" ") if part != "") if "  " in v else v
    for f in FORMATS:
        try:
            return datetime.datetime.strptime(squeezed, f).strftime("%Y-%m-%d")
        except ValueError:
            pass
    return v


def ingest(store, feed, mode="upload", default_batch_type="public"):
    people = {r["id"]: dict(r) for r in store["people"]}
    by_email = {}
    for pid in sorted(people):
        e = people[pid]["primary_email"]
        if e is not None and e not in by_email:
            by_email[e] = pid
    emails = {r["email"]: dict(r) for r in store["people_emails"]}
    courses = {r["id"]: dict(r) for r in store["courses"]}
    course_by_name = {}
    for cid in sorted(courses):
        course_by_name.setdefault(courses[cid]["name"], cid)
    batches = {r["id"]: dict(r) for r in store["batches"]}
    batch_by_key = {}
    for bid in sorted(batches):
        b = batches[bid]
        batch_by_key.setdefault((b["course_id"], b["batch_type"], b["start_date"], b["end_date"]), bid)
    enrollments = {r["id"]: dict(r) for r in store["enrollments"]}
    enr_pairs = {(r["person_id"], r["batch_id"]) for r in enrollments.values()}
    certs = {r["id"]: dict(r) for r in store["certifications"]}
    cert_pairs = {(r["person_id"], r["batch_id"]) for r in certs.values()}
    nxt = {k: max([0, *v]) for k, v in
           dict(people=people, emails=[r["id"] for r in emails.values()], courses=courses, batches=batches,
                enrollments=enrollments, certs=certs).items()}

    def new_id(kind):
        nxt[kind] += 1
        return nxt[kind]

    report = {}
    rows = sorted(feed, key=lambda r: (r["received_at"], r["upload_id"], r["line_no"]))
    seen_new = set()
    for raw in rows:
        r = dict(raw)
        if mode == "bulk":
            r = {k: (None if isinstance(v, str) and v in BULK_NULL else v) for k, v in r.items()}
        rep = report.setdefault(r["upload_id"], dict(v=0, r=0, new_people=0, new_enrollments=0))
        course, email = clean(r.get("course")), clean(r.get("primary_email"))
        if course is None or email is None:
            rep["r"] += 1
            continue
        rep["v"] += 1
        pid = by_email.get(email)
        fields = {f: clean(r.get(f)) for f in PERSON_FIELDS}
        if pid is None:
            pid = new_id("people")
            people[pid] = dict(id=pid, primary_email=email, **fields)
            by_email[email] = pid
            rep["new_people"] += 1
        else:
            for f, v in fields.items():
                if v is not None:
                    people[pid][f] = v
        claims = [(email, 1)]
        if mode == "upload" and clean(r.get("secondary_email")):
            claims.append((clean(r.get("secondary_email")), 0))
        for addr, prim in claims:
            if addr not in emails:
                emails[addr] = dict(id=new_id("emails"), person_id=pid, email=addr, is_primary=prim)
        cid = course_by_name.get(course)
        if cid is None:
            cid = new_id("courses")
            courses[cid] = dict(id=cid, name=course, description=None)
            course_by_name[course] = cid
        bt = clean(r.get("batch_type"))
        if bt is None:
            bt = r.get("form_batch_type") if mode == "upload" and r.get("form_batch_type") is not None else default_batch_type
        key = (cid, bt, norm_date(r.get("start_date")), norm_date(r.get("end_date")))
        bid = batch_by_key.get(key)
        if bid is None:
            bid = new_id("batches")
            batches[bid] = dict(id=bid, course_id=cid, batch_type=bt, start_date=key[2], end_date=key[3], notes=None)
            batch_by_key[key] = bid
        if (pid, bid) not in enr_pairs:
            eid = new_id("enrollments")
            att = clean(r.get("attended"))
            enrollments[eid] = dict(
                id=eid, person_id=pid, batch_id=bid,
                attended=1 if att is not None and att.lower() in ("yes", "1", "true") else 0,
                fee_waiver=clean(r.get("fee_waiver")), organization=clean(r.get("organization")),
                phone=clean(r.get("primary_phone")), domain=clean(r.get("domain")), notes=clean(r.get("notes")),
            )
            enr_pairs.add((pid, bid))
            rep["new_enrollments"] += 1
        cert = clean(r.get("certificate_id"))
        if mode == "upload" and cert == "-":
            cert = None
        if cert is not None and (pid, bid) not in cert_pairs:
            cid2 = new_id("certs")
            certs[cid2] = dict(
                id=cid2, person_id=pid, batch_id=bid, certificate_id=cert, certificate_url=None,
                issue_date=norm_date(r.get("issue_date")) if mode == "bulk" else None,
            )
            cert_pairs.add((pid, bid))
    upload_report = [
        dict(upload_id=u, new_people=v["new_people"], existing_people=v["v"] - v["new_people"],
             new_enrollments=v["new_enrollments"], skipped=v["r"] + v["v"] - v["new_enrollments"])
        for u, v in report.items()
    ]
    return dict(
        people=list(people.values()), people_emails=list(emails.values()), courses=list(courses.values()),
        batches=list(batches.values()), enrollments=list(enrollments.values()),
        certifications=list(certs.values()), upload_report=upload_report,
    )


def person_edits(store, edits):
    """Profile overwrites and secondary-address replacement, one edit at a time."""
    people = {r["id"]: dict(r) for r in store["people"]}
    emails = {r["id"]: dict(r) for r in store["people_emails"]}
    seen = set()
    for e in sorted(edits, key=lambda r: r["edit_seq"]):
        if e["edit_seq"] in seen or e["id"] not in people:
            continue
        seen.add(e["edit_seq"])
        p = people[e["id"]]
        for f in ("first_name", "last_name", "primary_phone", "city", "country", "social_media", "notes"):
            p[f] = e[f]
        p["organization"] = None if e["organization"] == "" else e["organization"]
        for rid in [rid for rid, r in emails.items() if r["person_id"] == p["id"] and r["is_primary"] == 0]:
            del emails[rid]
        primary = (p["primary_email"] or "").lower() if p["primary_email"] is not None else None
        taken = []
        for raw in e["emails"]:
            a = raw.strip().lower()
            if not a or a == primary or a in taken:
                continue
            taken.append(a)
            if any(r["email"] == a for r in emails.values()):
                continue
            rid = max(emails) + 1 if emails else 1
            emails[rid] = dict(id=rid, person_id=p["id"], email=a, is_primary=0)
    return dict(people=list(people.values()), people_emails=list(emails.values()))


def enrollment_edits(store, edits):
    enr = {r["id"]: dict(r) for r in store["enrollments"]}
    certs = {r["id"]: dict(r) for r in store["certifications"]}
    seen = set()
    for e in sorted(edits, key=lambda r: r["edit_seq"]):
        if e["edit_seq"] in seen or e["id"] not in enr:
            continue
        seen.add(e["edit_seq"])
        row = enr[e["id"]]
        row["attended"] = 1 if e["attended"] == "1" else 0
        row["fee_waiver"] = e["fee_waiver"] or None
        row["notes"] = e["notes"] or None
        v = clean(e["certificate_id"])
        hit = [c for c in certs.values() if c["person_id"] == row["person_id"] and c["batch_id"] == row["batch_id"]]
        if hit:
            hit[0]["certificate_id"] = v
        elif v is not None:
            rid = max(certs) + 1 if certs else 1
            certs[rid] = dict(id=rid, person_id=row["person_id"], batch_id=row["batch_id"], certificate_id=v,
                              certificate_url=None, issue_date=None)
    return dict(enrollments=list(enr.values()), certifications=list(certs.values()))


def batch_edits(store, edits):
    batches = {r["id"]: dict(r) for r in store["batches"]}
    seen = set()
    rejected = []
    for e in sorted(edits, key=lambda r: r["edit_seq"]):
        if e["edit_seq"] in seen or e["id"] not in batches:
            continue
        seen.add(e["edit_seq"])
        b = batches[e["id"]]
        key = (b["course_id"], b["batch_type"], e["start_date"], e["end_date"])
        clash = all(k is not None for k in key) and any(
            o["id"] != b["id"] and (o["course_id"], o["batch_type"], o["start_date"], o["end_date"]) == key
            for o in batches.values()
        )
        if clash:
            rejected.append(e["edit_seq"])
            continue
        b["start_date"], b["end_date"], b["notes"] = e["start_date"], e["end_date"], e["notes"]
    return dict(batches=list(batches.values()), rejected=rejected)


def _status(people, enr, certs, req, used):
    k, d = req["keep_id"], req["drop_id"]
    if k is None or k == 0 or k == d:
        return "invalid"
    if k not in people or d not in people:
        return "missing"
    for rows in (enr, certs):
        kb = {r["batch_id"] for r in rows.values() if r["person_id"] == k}
        db = {r["batch_id"] for r in rows.values() if r["person_id"] == d}
        if kb & db:
            return "conflict"
    return "ok"


def _merge_one(state, k, d):
    people, emails, enr, certs = state["people"], state["people_emails"], state["enrollments"], state["certifications"]
    for rows in (enr, certs):
        for r in rows.values():
            if r["person_id"] == d:
                r["person_id"] = k
    drop_rows = sorted((rid for rid, r in emails.items() if r["person_id"] == d))
    former = [emails[rid]["email"] for rid in drop_rows]
    for rid in drop_rows:
        del emails[rid]
    cands = []
    if people[d]["primary_email"] is not None:
        cands.append(people[d]["primary_email"])
    for a in former:
        if a not in cands:
            cands.append(a)
    kp = people[k]["primary_email"]
    for a in cands:
        if kp is not None and a.lower() == kp.lower():
            continue
        if any(r["email"] == a for r in emails.values()):
            continue
        rid = max(emails) + 1 if emails else 1
        emails[rid] = dict(id=rid, person_id=k, email=a, is_primary=0)
    for f in ("primary_phone", "city", "country", "organization", "social_media", "notes"):
        if people[k][f] is None:
            people[k][f] = people[d][f]
    del people[d]


def _state(store):
    return {t: {r["id"]: dict(r) for r in store[t]} for t in store}


def merge_people(store, pairs):
    """All requests are judged against the store before any merge; overlap is
    decided among requests that are neither invalid nor missing."""
    state = _state(store)
    first = {p["request_id"]: _status(state["people"], state["enrollments"], state["certifications"], p, None) for p in pairs}
    live = [p for p in pairs if first[p["request_id"]] not in ("invalid", "missing")]
    count = {}
    for p in live:
        for pid in (p["keep_id"], p["drop_id"]):
            count[pid] = count.get(pid, 0) + 1
    status = {}
    for p in pairs:
        s = first[p["request_id"]]
        if s not in ("invalid", "missing") and (count[p["keep_id"]] > 1 or count[p["drop_id"]] > 1):
            s = "overlap"
        status[p["request_id"]] = s
    for p in sorted(pairs, key=lambda r: r["request_id"]):
        if status[p["request_id"]] == "ok":
            _merge_one(state, p["keep_id"], p["drop_id"])
    out = {t: list(v.values()) for t, v in state.items()}
    out["status"] = status
    return out


def merge_until_stable(store, pairs):
    state = _state(store)
    pending = sorted(pairs, key=lambda r: r["request_id"])
    outcomes = []
    rnd = 0
    while pending:
        rnd += 1
        used = set()
        nxt = []
        for p in pending:
            s = _status(state["people"], state["enrollments"], state["certifications"], p, used)
            if s != "ok":
                outcomes.append((p["request_id"], s, None))
            elif p["keep_id"] in used or p["drop_id"] in used:
                nxt.append(p)
            else:
                _merge_one(state, p["keep_id"], p["drop_id"])
                used.update((p["keep_id"], p["drop_id"]))
                outcomes.append((p["request_id"], "merged", rnd))
        pending = nxt
    return dict(outcomes=outcomes, **{t: list(v.values()) for t, v in state.items()})
