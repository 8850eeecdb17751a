"""Reading the feed's tables, the writable table store, the bronze landing zone and feed transports."""
