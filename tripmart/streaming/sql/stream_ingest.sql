-- However the files arrive, the table ends up with the staged rows of all of them.
-- include: staged_feeds
