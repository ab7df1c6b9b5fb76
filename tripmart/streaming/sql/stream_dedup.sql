-- However the files arrive, the result is that of the batch model.
-- include: all_trips
