"""Physical plans keep the properties that matter at scale."""

import contextlib
import io

from cardrisk.plans import statements as statement_jobs


def plan_text(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_statement_resolution_combines_before_its_shuffle(spark, sf001):
    plan = plan_text(statement_jobs.resolved(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning(account_id")
    # The tree prints top-down: the partial aggregate sits below (after) the exchange.
    assert plan.index("partial_max", exchange) > exchange
    assert plan.count("Exchange") == 1


def test_known_at_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(statement_jobs.statements_as_known_at(spark, sf001), "formatted")
    assert "PushedFilters: [IsNotNull(posted_at), LessThanOrEqual(posted_at," in plan


def test_outreach_readout_reads_only_the_columns_it_uses(spark, sf001):
    from cardrisk.plans.accounts import outreach_experiment_readout

    plan = plan_text(outreach_experiment_readout(spark, sf001), "formatted")
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas
    for schema in schemas:
        assert "bill_amt1" in schema and "default_payment_next_month" in schema
        assert "bill_amt6" not in schema and "pay_amt1" not in schema and "sex" not in schema
