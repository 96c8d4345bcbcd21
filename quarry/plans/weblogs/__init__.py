"""Web access-log jobs: parsing and quarantine, traffic reports, rankings,
sketches and exports (see ``quarry.plans.weblogs.jobs``)."""
