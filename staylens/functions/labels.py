"""Labels of the 23 authorised-activity classes (e-PMSI table 1.D.2.IPA).

The labels are the published French wording, byte for byte: typographic
apostrophes, the trailing space of groupe_c_74 and the doubled spaces of
groupe_d_102 belong to it.  Group D classes have labels but no rule.
"""

from __future__ import annotations

# (class, label) of every authorised-activity class, in table order.
CLASS_LABELS = (
    ("groupe_a_1", "Diagnostic prénatal"),
    ("groupe_a_2", "Obstétrique"),
    ("groupe_a_3", "Néonatologie et Réanimation Néonatale"),
    ("groupe_a_4", "Activités cliniques d’assistance médicale à la procréation"),
    ("groupe_b_1", "Greffes d’organes et de cellules hématopoïétiques"),
    ("groupe_b_2", "Neurochirurgie"),
    ("groupe_b_3", "Chirurgie cardiaque"),
    ("groupe_b_4", "Grands brûlés"),
    ("groupe_b_5", "Neuroradiologie interventionnelle"),
    ("groupe_c_71", "Traitement du cancer : Chirurgie (séjours)"),
    ("groupe_c_72", "Traitement du cancer : Chimiothérapie (séjours)"),
    ("groupe_c_73", "Traitement du cancer : Chimiothérapie (séances)"),
    ("groupe_c_74", "Traitement du cancer : Radiothérapie (séjours) "),
    ("groupe_c_75", "Traitement du cancer : Radiothérapie (séances)"),
    ("groupe_c_76", "Cardiologie interventionnelle"),
    ("groupe_c_81", "Dialyses : Activités dans le champ IPA"),
    ("groupe_c_82", "Dialyses : Activités hors champ IPA"),
    ("groupe_d_091", "Activité interventionnelle (séjours)"),
    ("groupe_d_092", "Médecine hospitalisation partielle (séances)"),
    ("groupe_d_093", "Médecine hospitalisation partielle (séjours)"),
    ("groupe_d_094", "Médecine hospitalisation complète (séjours)"),
    ("groupe_d_101", "Chirurgie ambulatoire hors transferts, mutations ou décès"),
    ("groupe_d_102", "Chirurgie  en  hospitalisation  complète ou  sans  nuitée  avec  transfert,  mutation  ou décès"),
)

LABEL_OF = dict(CLASS_LABELS)
