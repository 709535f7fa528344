"""Table operators: snapshot deduplication, rankings, spatial joins and graphs."""
