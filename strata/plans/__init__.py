"""The sales model: silver and gold builds, reports and warehouse jobs."""
