"""Plain-Python restatement of the intake rules, used only to check the Spark jobs row by row."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

ROOT = [("forename", True, "s"), ("surname", True, "s"), ("dateOfBirth", True, "d"), ("nino", True, "s"),
        ("contactDetails", True, "o"), ("registrationChannel", True, "s"), ("nbaDetails", False, "o"),
        ("version", False, "s"), ("systemId", False, "s")]
CONTACT = [("address1", True), ("address2", True), ("address3", False), ("address4", False), ("address5", False),
           ("postcode", True), ("countryCode", False), ("email", False), ("phoneNumber", False),
           ("communicationPreference", True)]
BANK = [("sortCode", True), ("accountNumber", True), ("rollNumber", False), ("accountName", True)]

LIMITS = {
    "version": (1, 6, None), "systemId": (1, 20, None),
    "nino": (9, 9, r"^(([A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z])([0-9]{2})([0-9]{2})([0-9]{2})([A-D]{1})|((XX)(99)(99)(99)(X)))\Z"),
    "forename": (1, 26, None), "surname": (1, 300, None),
    "dateOfBirth": (8, 8, r"^[0-9]{4}(01|02|03|04|05|06|07|08|09|10|11|12)[0-9]{2}\Z"),
    "contactDetails.address1": (None, 35, None), "contactDetails.address2": (None, 35, None),
    "contactDetails.address3": (None, 35, None), "contactDetails.address4": (None, 35, None),
    "contactDetails.address5": (None, 35, None), "contactDetails.postcode": (None, 10, None),
    "contactDetails.countryCode": (2, 2, "[A-Z][A-Z]"), "contactDetails.communicationPreference": (2, 2, "00|02"),
    "contactDetails.phoneNumber": (None, 15, None),
    "contactDetails.email": (None, 254, "^[^\n\r  ]{1,64}@[^\n\r  ]{1,252}\\Z"),
    "registrationChannel": (None, 10, r"^online\Z|^callCentre\Z"),
    "nbaDetails.accountNumber": (1, 8, r"^([0-9]){1,8}\Z"), "nbaDetails.sortCode": (8, 8, r"^([0-9]){2}-([0-9]){2}-([0-9]){2}\Z"),
    "nbaDetails.accountName": (2, 35, None), "nbaDetails.rollNumber": (4, 18, r"^([0-9a-zA-Z/.-]{4,18})\Z"),
}
REQUIRED = {"": ["forename", "surname", "dateOfBirth", "contactDetails", "registrationChannel", "nino"],
            "contactDetails": ["address1", "address2", "postcode", "communicationPreference"],
            "nbaDetails": ["accountNumber", "sortCode", "accountName"]}


def parse(body):
    if body is None:
        return None, False
    try:
        return json.loads(body, parse_constant=_reject), True
    except (ValueError, RecursionError):
        return None, False


def _reject(name):
    raise ValueError(name)


def jtype(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def decode_date(s):
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    y, m, d = int(s[:4]), int(s[4:6]), int(s[6:])
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= 31:
        return None
    return dt.date(y, m, min(d, calendar.monthrange(y, m)[1]))


def decode(doc):
    """(failures, fields) of a parsed document."""
    if not isinstance(doc, dict):
        return [("$", "type")], None
    failures, fields = [], {}

    def leaf(obj, key, required, path, kind="s"):
        present = key in obj and obj[key] is not None
        if not present:
            if required:
                failures.append((path, "missing"))
            return None
        v = obj[key]
        if not isinstance(v, str):
            failures.append((path, "type"))
            return None
        if kind == "d" and decode_date(v) is None:
            failures.append((path, "date"))
        return v

    for key, required, kind in ROOT:
        if kind == "o":
            present = key in doc and doc[key] is not None
            if not present:
                if required:
                    failures.append((key, "missing"))
                continue
            if not isinstance(doc[key], dict):
                failures.append((key, "type"))
                continue
            for inner, req in (CONTACT if key == "contactDetails" else BANK):
                fields[f"{key}.{inner}"] = leaf(doc[key], inner, req, f"{key}.{inner}")
        else:
            fields[key] = leaf(doc, key, required, key, kind)
    return failures, fields


def clean(s):
    if s is None:
        return None
    s = s.replace("\t", " ").replace("\n", " ").replace("\r", " ")
    s = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)
    return re.sub(r"[ \t\n\x0b\f\r]{2,}", " ", s)


def squeeze(s):
    return None if s is None else clean(s).replace(" ", "")


def normalise(f):
    out = dict(f)
    for k in ["forename", "surname", "contactDetails.address1", "contactDetails.address2", "contactDetails.address3",
              "contactDetails.address4", "contactDetails.address5", "nbaDetails.accountName"]:
        out[k] = clean(f.get(k))
    for k in ["nino", "contactDetails.postcode", "contactDetails.communicationPreference", "registrationChannel",
              "nbaDetails.accountNumber", "nbaDetails.rollNumber"]:
        out[k] = squeeze(f.get(k))
    c = f.get("contactDetails.countryCode")
    if c is not None:
        c = re.sub(r"-[A-Za-z]+\Z", "", squeeze(c), count=1)
        c = None if c.lower() == "other" else c
    out["contactDetails.countryCode"] = c
    sc = f.get("nbaDetails.sortCode")
    if sc is not None:
        digits = squeeze(sc).replace("-", "").replace("_", "")
        sc = "-".join(digits[i:i + 2] for i in range(0, len(digits), 2))
    out["nbaDetails.sortCode"] = sc
    return out


def rule_items(path, value):
    lo, hi, pattern = LIMITS[path]
    items = []
    n = len(value)
    if lo is not None and n < lo:
        items.append(f"{path}:minLength")
    if hi is not None and n > hi:
        items.append(f"{path}:maxLength")
    if pattern is not None and not re.search(pattern, value):
        items.append(f"{path}:pattern")
    return items


def contract_items(doc):
    if not isinstance(doc, dict):
        return ["$:type"]
    items = []

    def obj(o, prefix, keys):
        for r in REQUIRED[prefix]:
            if r not in o:
                items.append(f"{prefix + '.' if prefix else ''}{r}:required")
        for k in o:
            if k not in keys:
                items.append(f"{prefix + '.' if prefix else ''}{k}:additionalProperties")
        for k in keys:
            if k not in o:
                continue
            path = f"{prefix}.{k}" if prefix else k
            v = o[k]
            if k in ("contactDetails", "nbaDetails") and not prefix:
                if isinstance(v, dict):
                    obj(v, k, [c for c, _ in (CONTACT if k == "contactDetails" else BANK)])
                else:
                    items.append(f"{k}:type")
            elif isinstance(v, str):
                items.extend(rule_items(path, v))
            else:
                items.append(f"{path}:type")

    obj(doc, "", [k for k, _, _ in ROOT])
    return sorted(set(items))


def triage(body, received_date):
    doc, ok = parse(body)
    if not ok:
        return "no_json", None
    failures, fields = decode(doc)
    if failures:
        return "decode", None
    f = normalise(fields)
    record_items = []
    for path in LIMITS:
        v = f.get(path)
        if path == "dateOfBirth":
            born = decode_date(fields["dateOfBirth"])
            v = "%04d%02d%02d" % (born.year, born.month, born.day)
        if v is not None:
            record_items.extend(rule_items(path, v))
    if record_items:
        return "contract", f["nino"]
    dob = decode_date(fields["dateOfBirth"])
    if dob > received_date:
        return "dob_future", f["nino"]
    if dob.year < 1800:
        return "dob_before_1800", f["nino"]
    return "accepted", f["nino"]


SUBJECT = {"create_account": "create account", "update_email": "update email",
           "query_account": "query account", "claimant_check": "uc claimant check"}


def settle(operation, reply):
    """(out_status, counted_error, alert) of one call; ``reply`` is (status, body, exception) or None."""
    status = reply[0] if reply is not None else None
    body = reply[1] if reply is not None else None
    status_alert = "Received unexpected http status in response to " + SUBJECT[operation]
    call_alert = "Failed to make call to " + SUBJECT[operation]
    if operation == "create_account":
        if status is None:
            return 500, True, call_alert
        doc, ok = parse(body)
        if status == 201:
            has_number = ok and isinstance(doc, dict) and isinstance(doc.get("accountNumber"), str)
            return (201, False, None) if has_number else (500, False, None)
        if status == 409:
            return 409, False, None
        return 500, True, status_alert
    if operation == "update_email":
        if status == 200:
            return 200, False, None
        return (500, True, status_alert) if status is not None else (500, True, call_alert)
    if operation == "query_account":
        if status in (200, 400):
            return status, False, None
        return (500, False, None) if status is not None else (500, True, call_alert)
    if status == 200 and parse(body)[1]:
        return 200, False, None
    if status == 200 or status is None:
        return 500, True, call_alert
    return 500, True, status_alert
