"""Record linkage: identify records that belong to the same person, within and across clinics."""
