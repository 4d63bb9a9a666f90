"""Entity resolution on valid records: match people, overlapping sources and job title variants."""
