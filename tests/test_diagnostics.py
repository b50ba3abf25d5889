"""Record-level diagnostics against the record-by-record walk in ``bruteforce``."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import duckdb
import pandas as pd
import pytest

import bruteforce as BF
from conftest import folder
from ledgerflow import queries as Q


def U(t):
    return None if t is None else t.replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("d", [folder("sf0.01")])
def test_diagnostics_match_walk(spark, d):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")

    def rows(sql):
        df = con.execute(sql).df()
        out = df.astype(object).where(pd.notna(df), None).to_dict("records")
        for r in out:
            for k, v in r.items():
                if isinstance(v, pd.Timestamp):
                    r[k] = v.to_pydatetime()
        return out

    pages = rows(f"select * from '{d}/feed_pages.parquet'")
    cursors = rows(f"select * from '{d}/feed_cursors.parquet'")
    recs = BF.records(pages)
    # envelope
    exp = sorted((f,p,pg,i,kind, BF.text(r.get('id')) if isinstance(r,dict) else None, r.get('created_on') if isinstance(r,dict) and isinstance(r.get('created_on'),str) else None, isinstance(r,dict) and 'created_on' in r) for f,p,pg,i,kind,r in recs)
    got = sorted(tuple(x) for x in Q.envelope_records(spark,d).collect())
    assert exp == got, 'envelope_records'
    # required
    per = defaultdict(lambda:[0,0])
    for f,p,pg,i,kind,r in recs:
        per[(f,p,pg)][0]+=1; per[(f,p,pg)][1]+= isinstance(r,dict) and 'created_on' in r
    exp = sorted((k[0],k[1],k[2],v[0],v[1],v[1]>0) for k,v in per.items())
    got = sorted(tuple(x) for x in Q.required_column_check(spark,d).collect())
    assert exp==got, 'required'
    # dropped
    c=Counter()
    for f,p,pg,i,kind,r in recs:
        if 'created_on' not in r: c[(f,p,'missing')]+=1
        elif r['created_on'] is None: c[(f,p,'null')]+=1
        else:
            t=BF.parse_time(r['created_on'])
            if t is None: c[(f,p,'unparseable')]+=1
            elif t<=BF.EPOCH: c[(f,p,'not_after_epoch')]+=1
    got = {(x.feed,x.poll_id,x.reason):x.records for x in Q.dropped_time_rows(spark,d).collect()}
    assert dict(c)==got, 'dropped'
    # page final status
    fin = BF.final_attempts(pages); cnt=Counter((r['feed'],r['poll_id'],r['page']) for r in pages)
    exp = sorted((k[0],k[1],k[2],cnt[k],v['fetch_id'],v['http_status'],v['http_status']==200) for k,v in fin.items())
    got = sorted(tuple(x) for x in Q.page_final_status(spark,d).collect())
    assert exp==got, 'final'
    # current cursors
    cur = BF.current_cursors(pages, cursors)
    got = {x.feed: U(x.cursor) for x in Q.current_cursors(spark,d).collect()}
    assert got=={k:v if v.tzinfo else v for k,v in cur.items()}, 'cursors'
    # advanced
    rep, ins = BF.bronze_load(pages, cursors)
    exp={}
    for (f,p),(n,c2) in rep.items():
        e=exp.setdefault(f,[0,cur[f]]); e[0]+=n; e[1]=max(e[1],c2)
    exp={f:(v[0],v[1],v[1]!=cur[f]) for f,v in exp.items()}
    got={x.feed:(x.inserted,U(x.cursor),x.moved) for x in Q.advanced_cursors(spark,d).collect()}
    assert exp==got, 'advanced'
    # late losses
    raw_ids = {'payin': {r['id'] for r in rows(f"select id from '{d}/payins.parquet'")}, 'payout': {r['id'] for r in rows(f"select id from '{d}/payouts.parquet'")}, 'merchant': {r['id'] for r in rows(f"select id from '{d}/merchants.parquet'")}}
    # start cursors per poll
    starts={}
    polls=defaultdict(list)
    for (f,p) in BF.cutoff(pages): polls[f].append(p)
    for f,ps in polls.items():
        c2=cur[f]
        for p in sorted(ps):
            starts[(f,p)]=c2; c2=rep[(f,p)][1]
    exp=sorted((f,p,pg,i,kind,BF.text(r.get('id')),t,starts[(f,p)]) for f,p,pg,i,kind,r in recs for t in [BF.parse_time(r.get('created_on'))] if t is not None and t<=starts[(f,p)] and (r.get('id') is None or kind=='account' or BF.text(r.get('id')) not in raw_ids[kind]))
    got=sorted((x.feed,x.poll_id,x.page,x.ordinal,x.kind,x.id,U(x.created_on),U(x.cursor)) for x in Q.late_row_losses(spark,d).collect())
    assert exp == got, 'late_row_losses'
    # freshness
    got={x.feed:(U(x.cursor),x.latest_poll,U(x.latest_seen),x.pending,x.lag_seconds) for x in Q.feed_freshness(spark,d).collect()}
    cut=BF.cutoff(pages); exp={}
    for f,ps in polls.items():
        lp=max(ps); ts=[BF.parse_time(r.get('created_on')) for ff,p,pg,i,kind,r in recs if ff==f and p==lp]
        ts=[t for t in ts if t is not None]
        ok=cut[(f,lp)][3]
        ls=max(ts) if ts and ok else None
        exp[f]=(cur[f],lp,ls,sum(1 for t in ts if t>cur[f]) if ok else 0, None if ls is None else math.floor((ls-cur[f]).total_seconds()))
    assert exp==got, 'freshness'


@pytest.mark.parametrize("d", [folder("sf0.001"), folder("sf0.01")])
def test_cycle_matches_walk(spark, d):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")

    def rows(sql):
        df = con.execute(sql).df()
        out = df.astype(object).where(pd.notna(df), None).to_dict("records")
        for r in out:
            for k, v in r.items():
                if isinstance(v, pd.Timestamp):
                    r[k] = v.to_pydatetime()
        return out

    pages = rows(f"select * from '{d}/feed_pages.parquet'")
    cursors = rows(f"select * from '{d}/feed_cursors.parquet'")
    raw = {"payin": rows(f"select * from '{d}/payins.parquet'"),
           "payout": rows(f"select * from '{d}/payouts.parquet'"),
           "merchant": rows(f"select * from '{d}/merchants.parquet'")}
    facts = rows(f"select * from '{d}/fact_history.parquet'")
    summ, losses = BF.cycle(pages, cursors, raw, facts)
    got = {(r.merchant_name, r.category, r.kyc_status): (r.total_payin, r.total_payout, r.txn_count)
           for r in Q.merchant_etl_cycle(spark, d).collect()}
    assert set(got) == set(summ)
    for k, (pi, po, n) in got.items():
        assert math.isclose(pi, summ[k][0], abs_tol=1e-6)
        assert math.isclose(po, summ[k][1], abs_tol=1e-6)
        assert n == summ[k][2]
    got_losses = sorted(((r.feed, r.poll_id, r.page, r.ordinal), r.txn_type)
                        for r in Q.cycle_mark_losses(spark, d).collect())
    assert got_losses == sorted((l[0], l[1]) for l in losses)
