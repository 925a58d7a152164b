"""postlake: Spark jobs for a social-media search lake (bronze pages, silver posts, gold reports)."""
