"""DataFrame -> DataFrame operators: audits, cleaning rules, dimensions, facts, checks and KPIs."""
