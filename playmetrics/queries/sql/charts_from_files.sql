WITH plays AS MATERIALIZED ${named_plays}
SELECT chart, label, amount FROM ${chart_datasets}
