SELECT patientlinkid, person_id, link_count FROM linked_people
