"""DataFrame-to-DataFrame operators: staging, events, funnels, star schema,
incremental merges, type-2 history, data tests, measures and audits."""
