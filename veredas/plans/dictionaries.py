"""Canonical label lists of the school domain.

A raw category is matched to a label by comparison key (see ``functions.text.match_key``); each
label is found under its own key. These values must equal the source system's labels, so they
are stated here as plain text.
"""

# Subjects taught; "mat" is an extra abbreviation key for Matemática.
SUBJECTS = [
    "Matemática", "Física", "Química", "Biologia", "História", "Geografia",
    "Português", "Inglês", "Filosofia", "Sociologia", "Redação",
]
SUBJECT_ALIASES = {"mat": "Matemática"}

# Cities of the school's region; unknown places are title-cased instead.
CITIES = [
    "Fortaleza", "Maracanaú", "Eusébio", "Juazeiro do Norte", "Sobral", "Caucaia",
    "Crato", "Horizonte", "Aquiraz", "Itapipoca", "Pacatuba",
]

# Teacher status, school units, teaching modes.
TEACHER_STATUS = ["Ativo", "Inativo"]
UNITS = ["Aldeota", "Centro", "Online", "Sul"]
MODES = ["Online", "Presencial", "Híbrido"]

# Student origin school and acquisition channel.
SCHOOL_TYPES = ["Pública", "Privada", "Federal", "Não informado"]
CHANNELS = ["Instagram", "Google", "Indicação", "WhatsApp", "Feira escolar"]

# Enrolment, mock-exam result and attendance statuses.
ENROLMENT_STATUS = ["Ativa", "Cancelada", "Concluída", "Trancada"]
RESULT_STATUS = ["Finalizado", "Ausente", "Incompleto"]
ATTENDANCE_STATUS = ["Presente", "Atrasado", "Ausente", "Justificado"]

# Mock-exam difficulty and the device a result was taken on.
DIFFICULTY = ["Fácil", "Média", "Difícil"]
DEVICES = ["Celular", "Desktop", "Papel", "Tablet"]

# Entrance-exam approvals: seat type, admission round and scholarship answer.
SEAT_TYPES = ["Ampla concorrência", "Cota escola pública", "PCD", "PPI"]
ADMISSION_ROUNDS = ["1ª chamada", "2ª chamada", "Lista de espera", "SISU", "Vestibular próprio"]
YES_NO = ["Sim", "Não", "Parcial"]

# Seat types that are quotas, and the open-competition seat type.
QUOTA_SEATS = ["PPI", "PCD", "Cota escola pública"]
OPEN_SEAT = "Ampla concorrência"

# Default label for categories left blank.
NOT_INFORMED = "Não informado"

# Comparison key of the admission round that marks a re-registered (duplicate) approval.
DUPLICATE_FLAG_KEY = "cadastro duplicado"

# Raw admission-round text of a flagged duplicate, exactly as the source system writes it.
DUPLICATE_FLAG_RAW = "Cadastro duplicado?"

# Attendance statuses that count as attended, and the status that marks a cancellation.
ATTENDED = ["Presente", "Atrasado"]
FINISHED = "Finalizado"
CANCELLED = "Cancelada"
