"""Jobs over ``events``: user events with free-form JSON properties."""
