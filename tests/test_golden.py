"""A hand-made case from CSV extracts to written records, in both profiles and both header styles."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from enrichkit.plans import party
from enrichkit.plans.job import run
from enrichkit.plans.schema import ROLES, SOURCE_HEADERS

EXTRACTS = {
    "organization": """org_class,org_id,org_name,tax_id,last_updated,party_type_code
1,1,Acme,T1,2020-01-01,10
1,2,Birch,,2020-01-01,10
1,3,Cedar,T3,2020-01-01,99
1,4,Dune,T4,2020-01-01,10
1,5,Elm,T5,2020-01-01,10
0,0,Fir,T6,2020-01-01,10
1,7,Gum,T7,2020-01-01,10
1,8,Holly,T8,2020-01-01,10
""",
    "party_role": """org_class,org_id,role_code,contract_class,contract_id
1,1,20,9,1
1,2,20,9,2
1,3,20,9,3
1,4,20,9,4
0,0,20,9,6
1,7,20,9,7
1,8,20,9,8
""",
    "contract_stub": """contract_class,contract_id,start_date,end_date,status_code,reference_number
9,1,2019-01-01,NULL,30,G1:A1
9,2,2019-02-01,2021-01-01,30,G1:ZZ
9,3,2019-03-01,NULL,30,G2
9,4,2019-04-01,NULL,30,G9:A1
9,6,2019-06-01,NULL,30,G1:A2:X
9,7,2019-07-01,NULL,30,G3:A1
9,8,2019-08-01,NULL,30,
""",
    "domain_code": """code,label
10,Employer
20,Holder
30,Active
""",
    "point_of_contact": """org_class,org_id,contact_name,valid_from,valid_to
1,1,Ann,NULL,NULL
1,1,Zoe,2019-01-01 00:00:00.000,2030-01-01 00:00:00.000
1,2,Bob,NULL,2001-01-01 00:00:00.000
1,3,Zed,NULL,NULL
1,3,amy,NULL,NULL
0,0,Cy,NULL,NULL
1,7,Di,,
""",
    "group_lookup": """group_no,account_no,group_name,org_code,market_segment,benefit_office,rating_state,bill_state
" G1 ",A1,One,M1,Large,East,NY,NJ
G1,A2:X,OneX,M9,Small,West,CA,OR
G2," ",Two," M2 ",Mid,North,TX,OK
G3,A1,,M3,Tiny,South,FL,GA
""",
    "master_org": """master_name,master_status,org_seq_id
M1,ACTIVE,1
M1,INACTIVE,2
M2,ACTIVE,3
"M2 ",ACTIVE,4
M3,active,5
""",
}

AS_WRITTEN = [
    "1~1|G1|One|A1|Acme|Employer|Holder|Active|T1|2019-01-01|NULL|Ann|Large|East|NJ|NY",
    "1~2|G1|ZZ|Birch|Employer|Holder|Active|2019-02-01|2021-01-01|Bob",
    "1~2|G1|ZZ|Birch|Employer|Holder|Active|2019-02-01|2021-01-01|Bob",
    "1~3|G2|Two||Cedar|Holder|Active|T3|2019-03-01|NULL|amy|Mid|North|OK|TX",
    "1~3|G2|Two||Cedar|Holder|Active|T3|2019-03-01|NULL|amy|Mid|North|OK|TX",
    "G1|OneX|A2:X|Fir|Employer|Holder|Active|T6|2019-06-01|NULL|Small|West|OR|CA",
    "1~7|G3|A1|Gum|Employer|Holder|Active|T7|2019-07-01|NULL|Tiny|South|GA|FL",
]

CORRECTED = [
    "1~1|G1|One|A1|Acme|Employer|Holder|Active|T1|2019-01-01|NULL|Zoe|Large|East|NJ|NY||",
    "1~2|G1|One|ZZ|Birch|Employer|Holder|Active||2019-02-01|2021-01-01||Large|East|NJ|NY||",
    "1~3|G2|Two||Cedar||Holder|Active|T3|2019-03-01|NULL|amy|Mid|North|OK|TX||",
    "1~3|G2|Two||Cedar||Holder|Active|T3|2019-03-01|NULL|amy|Mid|North|OK|TX||",
    "|G1|OneX|A2:X|Fir|Employer|Holder|Active|T6|2019-06-01|NULL||Small|West|OR|CA||",
    "1~7|G3||A1|Gum|Employer|Holder|Active|T7|2019-07-01|NULL|Di|Tiny|South|GA|FL||",
]


def _stage(folder: str, legacy_headers: bool) -> tuple[str, str]:
    for role, text in EXTRACTS.items():
        if legacy_headers:
            header, body = text.split("\n", 1)
            names = header.split(",")
            header = ",".join(SOURCE_HEADERS[role].get(n) or n for n in names).lower()
            text = header + "\n" + body
        os.makedirs(os.path.join(folder, "in"), exist_ok=True)
        with open(os.path.join(folder, "in", f"{role}.csv"), "w") as fh:
            fh.write(text)
    manifest = os.path.join(folder, "manifest.txt")
    with open(manifest, "w") as fh:
        fh.write("\n" + "\n".join(f" {role}.csv " for role in ROLES) + "\n\nextra_line_ignored.csv\n")
    return os.path.join(folder, "in"), manifest


@pytest.mark.parametrize("legacy_headers", [False, True])
@pytest.mark.parametrize("profile,expected", [(party.AS_WRITTEN, AS_WRITTEN), (party.CORRECTED, CORRECTED)])
def test_golden_case(spark, scratch_dir, legacy_headers, profile, expected):
    base, manifest = _stage(scratch_dir, legacy_headers)
    result = run(spark, base, manifest, os.path.join(scratch_dir, "out"), "records", profile=profile,
                 as_of="2020-06-01 00:00:00")
    assert Counter(r["record"] for r in result.records.collect()) == Counter(expected)
    assert result.preview == sorted(expected)[:5]


def test_rerun_replaces_output(spark, scratch_dir):
    base, manifest = _stage(scratch_dir, False)
    out = os.path.join(scratch_dir, "out")
    run(spark, base, manifest, out, "records")
    again = run(spark, base, manifest, out, "records")
    assert Counter(r["record"] for r in again.records.collect()) == Counter(AS_WRITTEN)


def test_parquet_extracts(spark, scratch_dir):
    """The job reads columnar extracts named by a manifest, with the same result as from tables."""
    from enrichkit.plans import party_sql

    from .conftest import duck, table_dir

    folder = table_dir("sf0.001")
    manifest = os.path.join(scratch_dir, "manifest.txt")
    with open(manifest, "w") as fh:
        fh.write("\n".join(f"{role}.parquet" for role in ROLES) + "\n")
    result = run(spark, folder, manifest, os.path.join(scratch_dir, "out"), "records", extract_format="parquet")
    got = Counter(r["record"] for r in result.records.collect())
    want = Counter(r[0] for r in duck(folder).execute(party_sql.PARTY_EXTRACT_SQL).fetchall())
    assert got == want


def test_run_resumes_after_a_late_failure(spark, scratch_dir, monkeypatch):
    """A run that fails after the joins leaves their result, which only a run over the same extracts takes up."""
    base, manifest = _stage(scratch_dir, False)
    out = os.path.join(scratch_dir, "out")

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="stopped"):
        broken.setattr(party, "to_records", fail)
        run(spark, base, manifest, out, "records")
    resumed = run(spark, base, manifest, out, "records")
    assert resumed.resumed_from and os.path.isdir(resumed.resumed_from)
    assert Counter(r["record"] for r in resumed.records.collect()) == Counter(AS_WRITTEN)
    with open(os.path.join(base, "domain_code.csv"), "a") as file:
        file.write("99,Other\n")
    changed = run(spark, base, manifest, out, "records")
    assert changed.resumed_from is None and "Cedar|Other" in "".join(r["record"] for r in changed.records.collect())
    assert sorted(os.listdir(out)) == sorted(["records", os.path.basename(resumed.resumed_from)])
